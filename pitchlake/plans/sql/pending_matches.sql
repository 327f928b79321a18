-- uses: plans/start_time_lookup
SELECT *, row_number() OVER (PARTITION BY season_id ORDER BY match_path, match_id) AS position,
       count(*) OVER (PARTITION BY season_id) AS total
FROM (
    SELECT DISTINCT season_id, match_id, match_path
    FROM season_matches JOIN start_time_lookup USING (match_id)
    WHERE has_happened AND season_id IN (SELECT id FROM seasons)
      AND match_path || '/events.json' NOT IN (SELECT path FROM stored_objects)
)
