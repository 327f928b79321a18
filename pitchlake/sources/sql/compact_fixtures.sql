-- uses: sources/latest_fixtures
SELECT id, starttime, status, home_team_name, away_team_name, home_score, away_score,
       venue.name AS venue_name, run_id,
       (SELECT count(DISTINCT (run_id, pos)) FROM monthly_matches WHERE id = fixture.id) AS versions
FROM latest_fixtures fixture
