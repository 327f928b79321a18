-- uses: extract/artifacts
-- Both sides of each match's current document.
SELECT match_id, modified_at, path, side, doc -> ('$.matchCentreData.' || side) AS team,
       (team ->> 'teamId')::BIGINT AS team_id,
       (doc ->> ('$.matchCentreData.' || if(side = 'home', 'away', 'home') || '.teamId'))::BIGINT
           AS opponent_id
FROM (
    SELECT DISTINCT ON (match_id) * FROM artifacts WHERE match_id IS NOT NULL
    ORDER BY modified_at DESC, path DESC
), unnest(['home', 'away']) sides(side)
