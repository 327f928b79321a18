-- uses: extract/current_events sources/latest_fixtures
SELECT match_id, home_score, away_score,
       count(DISTINCT event_id) FILTER (type = 'Goal' AND team_id = home_team_id) AS home_goals,
       count(DISTINCT event_id) FILTER (type = 'Goal' AND team_id = away_team_id) AS away_goals,
       home_goals = home_score AND away_goals = away_score AS agrees
FROM current_artifacts
LEFT JOIN current_events USING (match_id)
JOIN latest_fixtures ON id = match_id
WHERE status = 'finished' AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL
  AND home_score IS NOT NULL AND away_score IS NOT NULL
GROUP BY match_id, home_score, away_score
