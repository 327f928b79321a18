SELECT tournament_name, count(DISTINCT id) AS season_count, count(match_path) AS matches,
       count(DISTINCT (season_id, date)) FILTER (date IS NOT NULL) AS months,
       count(DISTINCT match_id) FILTER (match_id IN (SELECT id FROM monthly_matches))
           AS with_fixture,
       first(match_path ORDER BY date NULLS LAST, match_path) AS first_match_path
FROM (SELECT DISTINCT tournament_name, id FROM seasons)
LEFT JOIN (SELECT DISTINCT * EXCLUDE (run_id) FROM season_matches) ON season_id = id
GROUP BY tournament_name
