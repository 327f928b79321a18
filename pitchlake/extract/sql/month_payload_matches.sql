-- uses: extract/month_payloads
SELECT capture_id, request_id, (place - 1)::INT AS match_pos, date, (item ->> 'id')::BIGINT AS id,
       item ->> 'starttime' AS starttime, item ->> 'status' AS status,
       item ->> 'home_team_name' AS home_team_name, item ->> 'away_team_name' AS away_team_name,
       (item ->> 'home_score')::INT AS home_score, (item ->> 'away_score')::INT AS away_score,
       item ->> '$.venue.name' AS venue_name, (item ->> 'attendance')::INT AS attendance
FROM month_payloads, unnest(matches) WITH ORDINALITY listed(item, place)
