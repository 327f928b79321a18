-- uses: traffic/responses traffic/bodies
SELECT run_id, kind, count(*) AS responses, count(*) FILTER (lost) AS without_body,
       count(*) FILTER (lost AND served) AS recovered
FROM (
    SELECT run_id, kind, body IS NULL AS lost,
           count(body) OVER (PARTITION BY capture_id, responses.url) > 0 AS served
    FROM responses LEFT JOIN bodies USING (capture_id, request_id)
    WHERE kind IS NOT NULL
)
GROUP BY ALL
