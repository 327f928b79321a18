SELECT table_name, run_id, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       count(*) - count(id) AS null_ids
FROM (
    SELECT 'seasons' AS table_name, run_id, id FROM seasons
    UNION ALL SELECT 'season_matches', run_id, match_id::VARCHAR FROM season_matches
    UNION ALL SELECT 'monthly_matches', run_id, id::VARCHAR FROM monthly_matches
)
GROUP BY ALL
