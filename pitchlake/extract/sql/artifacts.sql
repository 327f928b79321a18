-- Every stored event document; match_id and event_count are null if it is unreadable.
SELECT path, path[:-13] AS match_path, modified_at, try_cast(content AS JSON) AS doc,
       if(json_type(doc, 'matchId') LIKE '%BIGINT', doc ->> 'matchId', NULL)::BIGINT AS match_id,
       if(match_id IS NULL, NULL,
          coalesce(json_array_length(doc, '$.matchCentreData.events'), 0))::BIGINT AS event_count
FROM stored_objects
WHERE ends_with(path, '/events.json')
