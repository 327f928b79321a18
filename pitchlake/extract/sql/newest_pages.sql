-- uses: extract/match_pages
SELECT DISTINCT ON (match_id) * FROM match_pages WHERE match_id IS NOT NULL
ORDER BY fetched_at DESC, capture_id DESC, request_id DESC
