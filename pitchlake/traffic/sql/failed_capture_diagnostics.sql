-- uses: traffic/readable_entries
SELECT capture_id, step, count(pos) AS total_entries, count(url) AS response_count,
       coalesce(list(url ORDER BY pos) FILTER (url IS NOT NULL), [])[:if(step = 'seasons', 20, 10)]
           AS first_urls
FROM captures
LEFT JOIN (SELECT DISTINCT capture_id, pos FROM network_log) USING (capture_id)
LEFT JOIN (SELECT capture_id, pos, params ->> '$.response.url' AS url FROM readable_entries)
    USING (capture_id, pos)
WHERE step IN ('seasons', 'events')
GROUP BY capture_id, step
HAVING bool_or(if(step = 'seasons',
                  url LIKE 'https://stats.example/regions/%' AND length(url) > 100,
                  url LIKE 'https://stats.example/matches/%' AND url LIKE '%/live')) IS NOT TRUE
