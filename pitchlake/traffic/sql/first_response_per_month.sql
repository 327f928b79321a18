-- uses: traffic/responses
SELECT capture_id, date, min(pos) AS pos, arg_min(url, pos) AS url, count(*) - 1 AS duplicates,
       tournament_name || '/' || season_id || '/' || date AS month_path
FROM responses JOIN captures USING (capture_id)
WHERE step = 'matches' AND kind = 'month' AND date IS NOT NULL
GROUP BY ALL
