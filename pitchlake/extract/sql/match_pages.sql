-- uses: extract/page_documents
SELECT * FROM page_documents WHERE url LIKE 'https://stats.example/matches/%' AND url LIKE '%/live'
