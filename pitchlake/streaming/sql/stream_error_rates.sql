-- uses: traffic/responses
SELECT date_trunc('hour', make_timestamp(timestamp * 1000)) AS hour_start, count(*) AS responses,
       count(*) FILTER (status >= 400) AS errors,
       count(*) FILTER (status IN (403, 429)) AS throttled, errors / count(*) AS error_rate
FROM responses
GROUP BY hour_start
