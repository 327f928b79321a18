-- uses: sources/starts
SELECT tournaments, count(*) AS matches,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_seconds,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_seconds,
       count(*) FILTER (delay BETWEEN 0 AND 86400) AS within_day
FROM (
    SELECT tournaments, floor(epoch(min(created_ts) - kickoff))::BIGINT AS delay
    FROM scrape_runs JOIN starts USING (match_id)
    WHERE is_scrapped AND kickoff IS NOT NULL
    GROUP BY tournaments, match_id, kickoff
)
GROUP BY tournaments
