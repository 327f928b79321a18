SELECT DISTINCT tournament_name, match_id, match_path, match_url, date, season_id
FROM season_matches JOIN seasons ON season_id = id
WHERE tournament_name IS NOT NULL AND date BETWEEN '202409' AND '202501'
