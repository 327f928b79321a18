-- uses: extract/current_events
SELECT match_id, team_id, count(*) FILTER (type = 'Pass') AS passes,
       count(*) FILTER (type = 'Pass' AND successful) AS completed,
       completed / nullif(passes, 0) AS pass_accuracy,
       count(*) FILTER (is_shot) AS shots, count(*) FILTER (type = 'Goal') AS goals,
       passes / nullif(sum(passes) OVER (PARTITION BY match_id), 0) AS pass_share
FROM current_events
WHERE team_id IS NOT NULL
GROUP BY match_id, team_id
