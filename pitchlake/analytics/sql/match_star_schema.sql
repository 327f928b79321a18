-- uses: analytics/match_sides extract/current_events sources/starts
SELECT match_id, player_id,
       first(player ->> 'name') OVER (PARTITION BY player_id ORDER BY modified_at DESC, path DESC)
           AS player_name,
       team_id, team_name, opponent_id, (player ->> 'isFirstEleven')::BOOLEAN AS is_starter, kickoff,
       if(side = 'home', home_score, away_score) AS goals_for,
       if(side = 'home', away_score, home_score) AS goals_against, coalesce(actions, 0) AS events
FROM (
    SELECT DISTINCT ON (match_id, player_id) *, (player ->> 'playerId')::BIGINT AS player_id
    FROM match_sides, unnest(json_extract(team, '$.players[*]')) WITH ORDINALITY listed(player, place)
    WHERE player_id IS NOT NULL
    ORDER BY side DESC, place
)
LEFT JOIN (
    SELECT DISTINCT ON (team_id) team_id, team ->> 'name' AS team_name FROM match_sides
    ORDER BY modified_at DESC, path DESC, side DESC
) USING (team_id)
LEFT JOIN (SELECT match_id, player_id, count(*) AS actions FROM current_events GROUP BY ALL)
    USING (match_id, player_id)
LEFT JOIN starts USING (match_id)
LEFT JOIN (SELECT id AS match_id, home_score, away_score FROM latest_fixtures) USING (match_id)
