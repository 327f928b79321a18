-- uses: extract/month_payloads
SELECT capture_id, request_id,
       CASE WHEN body IS NULL THEN 'no_body'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN coalesce(json_array_length(doc, 'tournaments'), 0) = 0 THEN 'no_tournaments'
            WHEN len(matches) = 0 THEN 'no_matches'
            WHEN NOT list_has_all(flatten([json_keys(m) FOR m IN matches]), ['incidents', 'bets'])
                THEN 'missing_column'
            ELSE 'ok' END AS verdict,
       coalesce(len(matches), 0) AS matches,
       coalesce(len([m FOR m IN matches IF (m ->> 'id') IS NULL]), 0) AS without_id
FROM month_payloads
