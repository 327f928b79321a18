-- uses: extract/current_artifacts
SELECT match_id, event_pos::INT AS event_pos, (e ->> 'id')::BIGINT AS event_id,
       (e ->> 'minute')::INT AS minute, (e ->> 'second')::INT AS second,
       (e ->> 'teamId')::BIGINT AS team_id, (e ->> 'playerId')::BIGINT AS player_id,
       e ->> 'type' AS type, (e ->> 'successful')::BOOLEAN AS successful,
       nullif((e ->> 'x')::DOUBLE, 'NaN') AS x, nullif((e ->> 'y')::DOUBLE, 'NaN') AS y,
       nullif((e ->> 'endX')::DOUBLE, 'NaN') AS end_x, nullif((e ->> 'endY')::DOUBLE, 'NaN') end_y,
       e ->> '$.qualifiers[*].name' AS qualifiers,
       (e ->> 'receiverId')::BIGINT AS receiver_id, (e ->> '$.tags[*]')::BIGINT[] AS tags,
       type IN ('Goal', 'SavedShot', 'MissedShot', 'ShotOnPost') AS is_shot
FROM (
    SELECT match_id, unnest(items) AS e, unnest(range(len(items))) AS event_pos
    FROM (SELECT match_id, doc -> '$.matchCentreData.events[*]' AS items FROM current_artifacts)
)
