-- uses: sources/latest_fixtures
SELECT id, starttime, status, home_score, away_score, run_id, written_at FROM latest_fixtures
