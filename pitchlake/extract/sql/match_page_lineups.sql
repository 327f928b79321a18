-- uses: extract/match_pages
SELECT match_id, side, (place - 1)::INT AS player_pos, (team ->> 'teamId')::BIGINT AS team_id,
       (player ->> 'playerId')::BIGINT AS player_id, player ->> 'name' AS name,
       (player ->> 'isFirstEleven')::BOOLEAN AS is_starter,
       nullif((player ->> 'rating')::DOUBLE, 'NaN') AS rating
FROM (
    SELECT match_id, side, doc -> ('$.matchCentreData.' || side) AS team
    FROM (
        SELECT DISTINCT ON (match_id) match_id, doc FROM match_pages
        WHERE match_id IS NOT NULL AND json_type(doc, 'matchCentreData') = 'OBJECT'
        ORDER BY fetched_at DESC, capture_id DESC, request_id DESC
    ), unnest(['home', 'away']) sides(side)
), unnest(json_extract(team, '$.players[*]')) WITH ORDINALITY players(player, place)
