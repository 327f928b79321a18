-- uses: traffic/readable_entries
-- Every response once, with the kind and the month of its URL.
SELECT *, nullif(regexp_extract(url, 'd=([0-9]{6})', 1), '') AS date,
       CASE WHEN url LIKE 'https://stats.example/regions/%' AND length(url) > 100 THEN 'season'
            WHEN url LIKE 'https://stats.example/tournaments/%&isAggregate=false' THEN 'month'
            WHEN url LIKE 'https://stats.example/matches/%' AND url LIKE '%/live' THEN 'live'
       END AS kind
FROM (
    SELECT capture_id, pos, run_id, timestamp, params, params ->> 'requestId' AS request_id,
           params ->> '$.response.url' AS url, (params ->> '$.response.status')::INT AS status
    FROM readable_entries
    WHERE method = 'Network.responseReceived'
)
WHERE url IS NOT NULL
