-- uses: extract/current_events
SELECT team_id, tag, count(*) AS uses, count(DISTINCT match_id) AS matches
FROM (SELECT match_id, team_id, unnest(tags) AS code FROM current_events)
LEFT JOIN (
    SELECT match_id, item.value::BIGINT AS code, min(item.key) AS tag
    FROM (SELECT match_id, doc -> 'matchCentreEventTypeJson' AS names FROM current_artifacts),
         json_each(names) item
    GROUP BY ALL
) USING (match_id, code)
WHERE code IS NOT NULL
GROUP BY ALL
