-- uses: analytics/team_results
SELECT season_id, team_id, count(*) AS played, count(*) FILTER (scored > conceded) AS won,
       count(*) FILTER (scored = conceded) AS drawn, count(*) FILTER (scored < conceded) AS lost,
       sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
       3 * won + drawn AS points,
       rank() OVER (PARTITION BY season_id
                    ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC) AS place
FROM team_results JOIN (SELECT DISTINCT season_id, match_id FROM season_matches) USING (match_id)
GROUP BY season_id, team_id
