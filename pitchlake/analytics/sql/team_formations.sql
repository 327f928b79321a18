-- uses: extract/current_artifacts
SELECT (team ->> 'teamId')::BIGINT AS team_id,
       names ->> ('$."' || (spell ->> 'formationId') || '"') AS formation,
       count(*) AS spells, count(DISTINCT match_id) AS matches,
       count(*) FILTER ((spell ->> 'startMinute')::INT = 0) AS starts,
       sum(greatest((spell ->> 'endMinute')::INT - (spell ->> 'startMinute')::INT, 0))::BIGINT
           AS minutes
FROM (
    SELECT match_id, doc -> 'formationIdNameMappings' AS names,
           unnest(json_extract(doc, ['$.matchCentreData.home', '$.matchCentreData.away'])) AS team
    FROM current_artifacts
), unnest(json_extract(team, '$.formations[*]')) listed(spell)
GROUP BY ALL
