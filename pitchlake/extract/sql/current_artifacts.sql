-- uses: extract/artifacts
SELECT DISTINCT ON (match_id) match_id, doc FROM artifacts WHERE match_id IS NOT NULL
ORDER BY modified_at DESC, path DESC
