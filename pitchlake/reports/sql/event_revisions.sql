-- uses: extract/current_artifacts extract/newest_pages
SELECT match_id, event_id,
       CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(is_new) THEN 'added' ELSE 'removed' END
           AS change
FROM (
    SELECT match_id, is_new, (e ->> 'id')::BIGINT AS event_id,
           arg_min(e ->> ['type', 'minute', 'second', 'teamId', 'playerId', 'successful'], place)
               AS facts
    FROM (
        SELECT match_id, is_new, unnest(items) AS e, unnest(range(len(items))) AS place
        FROM (
            SELECT *, doc -> '$.matchCentreData.events[*]' AS items
            FROM (SELECT match_id, doc, false AS is_new FROM current_artifacts
                  UNION ALL SELECT match_id, doc, true FROM newest_pages)
            WHERE json_type(doc, '$.matchCentreData.events') = 'ARRAY'
            QUALIFY count(*) OVER (PARTITION BY match_id) = 2
        )
    )
    GROUP BY ALL
)
WHERE event_id IS NOT NULL
GROUP BY match_id, event_id
HAVING count(*) = count(DISTINCT facts)
