-- uses: extract/month_payloads
SELECT DISTINCT season_id, date, match_id,
       'https://stats.example/matches/' || match_id || '/live' AS match_url
FROM (SELECT capture_id, date, (unnest(matches) ->> 'id')::BIGINT AS match_id FROM month_payloads)
JOIN (SELECT capture_id, season_id FROM captures WHERE step = 'matches') USING (capture_id)
ANTI JOIN season_matches USING (season_id, date, match_id)
WHERE season_id IS NOT NULL AND date IS NOT NULL AND match_id IS NOT NULL
