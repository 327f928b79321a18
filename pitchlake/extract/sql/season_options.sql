-- uses: extract/page_options
SELECT * EXCLUDE (url) FROM page_options
WHERE url LIKE 'https://stats.example/regions/%' AND length(url) > 100
