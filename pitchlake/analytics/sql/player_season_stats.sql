-- uses: extract/current_events
SELECT season_id, player_id, count(DISTINCT match_id) AS matches,
       count(*) FILTER (type = 'Pass') AS passes,
       count(*) FILTER (type = 'Pass' AND successful) AS completed,
       count(*) FILTER (is_shot) AS shots, count(*) FILTER (type = 'Goal') AS goals,
       rank() OVER (PARTITION BY season_id ORDER BY goals DESC) AS goal_rank
FROM current_events JOIN (SELECT DISTINCT season_id, match_id FROM season_matches) USING (match_id)
WHERE player_id IS NOT NULL
GROUP BY season_id, player_id
