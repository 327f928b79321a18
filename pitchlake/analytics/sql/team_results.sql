-- uses: sources/latest_fixtures
-- Every final result from each team's side.
SELECT id AS match_id, unnest([home_team_id, away_team_id]) AS team_id,
       unnest([away_team_id, home_team_id]) AS opponent_id,
       unnest([home_score, away_score]) AS scored, unnest([away_score, home_score]) AS conceded
FROM latest_fixtures
WHERE status = 'finished' AND home_team_id != away_team_id
  AND home_score IS NOT NULL AND away_score IS NOT NULL
