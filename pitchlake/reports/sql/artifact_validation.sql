-- uses: extract/artifacts
SELECT path,
       CASE WHEN match_id IS NULL THEN 'unreadable'
            WHEN match_id::VARCHAR != string_split(path, '/')[-2] THEN 'wrong_match'
            WHEN (doc ->> 'matchCentreData') IS NULL THEN 'no_data'
            WHEN (doc ->> '$.matchCentreData.elapsed') IS DISTINCT FROM 'FT' THEN 'unfinished'
            WHEN event_count = 0 THEN 'no_events' ELSE 'ok' END AS verdict,
       match_id, event_count,
       if(match_id IS NULL, NULL, list_count(ids) - len(list_distinct(ids))) AS repeated_events
FROM (SELECT *, doc ->> '$.matchCentreData.events[*].id' AS ids FROM artifacts)
