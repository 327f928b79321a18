-- uses: traffic/responses
SELECT capture_id, target_url, pos, url, url = target_url AS is_equal
FROM (SELECT DISTINCT capture_id, url AS target_url FROM responses WHERE kind IN ('month', 'live'))
JOIN responses USING (capture_id)
WHERE contains(target_url, url)
