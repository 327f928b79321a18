-- uses: traffic/responses
SELECT run_id, host, count(*) AS responses, count(DISTINCT capture_id) AS capture_count,
       count(*) FILTER (status >= 400) AS errors,
       count(*) FILTER (status IN (403, 429)) AS throttled, max(in_minute) AS peak_per_minute
FROM (
    SELECT *, count(*) OVER (PARTITION BY run_id, host, floor(timestamp / 60000)) AS in_minute
    FROM (
        SELECT *, if(regexp_matches(url, '^https?://'),
                     lower(regexp_extract(url, '://([^/:?#]*)', 1)), NULL) AS host
        FROM responses
    )
)
GROUP BY ALL
