-- uses: plans/matches_force_refresh
SELECT id, field, kind AS json_type,
       if(kind = 'boolean', value, NULL)::BOOLEAN AS boolean_value,
       if(kind = 'number', value, NULL)::DOUBLE AS number_value,
       if(kind = 'string', value ->> '$', NULL) AS text_value,
       CASE kind WHEN 'array' THEN json_array_length(value)
                 WHEN 'object' THEN list_unique(json_keys(value)) END::BIGINT AS size
FROM (SELECT id FROM matches_force_refresh)
LEFT JOIN (
    SELECT id, field, item -> ('/' || replace(replace(field, '~', '~0'), '/', '~1')) AS value,
           CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
                WHEN json_type(value) IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL')
                THEN lower(json_type(value)) ELSE 'number' END AS kind
    FROM (
        SELECT DISTINCT ON (id) (item ->> 'id')::BIGINT AS id, item
        FROM season_months, unnest(matches) WITH ORDINALITY listed(item, place)
        ORDER BY captured_at DESC, capture_id DESC, date DESC, place DESC
    ), unnest(json_keys(item)) fields(field)
    WHERE kind != 'null' AND value::VARCHAR != 'NaN' AND field NOT IN (
        'id', 'starttime', 'status', 'home_team_id', 'home_team_name', 'away_team_id',
        'away_team_name', 'home_score', 'away_score', 'venue', 'attendance', 'note', 'incidents', 'bets')
) USING (id)
