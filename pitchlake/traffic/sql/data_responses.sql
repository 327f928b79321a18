-- uses: traffic/responses
SELECT capture_id, pos, kind, url, status,
       pos = min(pos) OVER same AS is_first, pos = max(pos) OVER same AS is_last
FROM responses
WHERE kind IS NOT NULL
WINDOW same AS (PARTITION BY capture_id, kind)
