-- uses: plans/captured_months plans/first_bodies
-- The captured months of known seasons; doc is null if the payload is missing or not JSON.
SELECT season_id, season_prefix, date, capture_id, captured_at, try_cast(body AS JSON) AS doc,
       doc -> '$.tournaments[0].matches[*]' AS matches
FROM (SELECT DISTINCT id AS season_id, season_prefix FROM seasons)
JOIN captured_months USING (season_id)
LEFT JOIN first_bodies USING (capture_id, url)
