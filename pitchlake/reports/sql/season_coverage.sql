-- uses: sources/latest_fixtures
SELECT tournament_name, seasons.id AS season_id, count(DISTINCT match_id) AS matches,
       count(DISTINCT match_id) FILTER (status = 'finished') AS finished,
       count(DISTINCT match_id) FILTER (status = 'finished' AND path IS NOT NULL) AS covered,
       covered / nullif(finished, 0) AS coverage
FROM seasons
LEFT JOIN season_matches ON season_id = seasons.id
LEFT JOIN latest_fixtures ON latest_fixtures.id = match_id
LEFT JOIN stored_objects ON path = match_path || '/events.json'
GROUP BY tournament_name, seasons.id
