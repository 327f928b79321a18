SELECT DISTINCT * FROM (
    SELECT 'unknown_season' AS issue, season_id AS subject
    FROM season_matches ANTI JOIN seasons ON season_id = id
    UNION ALL
    SELECT 'no_fixture', match_id::VARCHAR
    FROM season_matches ANTI JOIN monthly_matches ON match_id = id
    UNION ALL
    SELECT 'no_routing', id::VARCHAR FROM monthly_matches ANTI JOIN season_matches ON match_id = id
    UNION ALL
    SELECT 'several_paths', match_id::VARCHAR
    FROM season_matches GROUP BY match_id HAVING count(DISTINCT match_path) > 1
    UNION ALL
    SELECT 'stray_artifact', path
    FROM stored_objects ANTI JOIN season_matches ON path = match_path || '/events.json'
    WHERE ends_with(path, '/events.json')
    UNION ALL
    SELECT 'lost_artifact', match_id::VARCHAR
    FROM scrape_runs
    ANTI JOIN (FROM season_matches JOIN stored_objects ON path = match_path || '/events.json')
        USING (match_id)
    WHERE is_scrapped
)
WHERE subject IS NOT NULL
