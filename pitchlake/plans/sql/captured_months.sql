-- uses: plans/newest_captures traffic/responses
SELECT season_id, date, arg_min(url, pos) AS url, capture_id, captured_at
FROM newest_captures JOIN responses USING (capture_id)
WHERE step = 'matches' AND kind = 'month' AND date IS NOT NULL
GROUP BY ALL
