-- uses: plans/captured_months
SELECT season_id, date, url, capture_id,
       season_id IN (SELECT season_id FROM season_matches) AS season_has_months
FROM captured_months ANTI JOIN season_matches USING (season_id, date)
