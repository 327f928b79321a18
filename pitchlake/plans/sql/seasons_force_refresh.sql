-- uses: plans/listed_seasons
SELECT DISTINCT ON (tournament_name, id) tournament_name, id, url, season_prefix, run_id,
       count(DISTINCT run_id) OVER (PARTITION BY tournament_name, id) AS versions
FROM (FROM seasons UNION ALL BY NAME FROM listed_seasons)
LEFT JOIN (SELECT run_id, created_ts FROM run_settings) USING (run_id)
ORDER BY run_id = 'run-new' DESC, created_ts DESC NULLS LAST, run_id DESC
