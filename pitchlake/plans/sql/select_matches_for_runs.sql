-- uses: plans/run_options
SELECT DISTINCT run_settings.run_id, match_id, match_path, match_url, date, season_id
FROM run_settings
JOIN run_options USING (run_id)
JOIN seasons USING (tournament_name)
JOIN season_matches ON season_id = id
WHERE CASE selection WHEN 'range' THEN date BETWEEN first_month AND last_month
                     WHEN 'season' THEN season_id = season_filter
                     WHEN 'match' THEN match_id::VARCHAR = match_filter ELSE true END
