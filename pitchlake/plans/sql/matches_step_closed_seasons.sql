-- uses: plans/season_months
SELECT season_id, season_prefix, status,
       if(status = 'saved', dates, 0) AS months,
       if(status = 'saved', items, 0)::BIGINT AS match_rows
FROM (
    SELECT season_id, season_prefix, count(date) AS dates, sum(len(matches)) AS items,
           CASE WHEN season_id IN (SELECT season_id FROM season_matches) THEN 'skipped'
                WHEN count(date) = 0 THEN 'skipped'
                WHEN count(doc) < count(date) THEN 'failed' ELSE 'saved' END AS status
    FROM (SELECT DISTINCT id AS season_id, season_prefix FROM seasons)
    LEFT JOIN season_months USING (season_id, season_prefix)
    GROUP BY season_id, season_prefix
)
