SELECT match_id, count(*) AS attempts, count(*) FILTER (NOT is_scrapped) AS failures,
       min(created_ts) FILTER (is_scrapped) AS first_saved_at, max(created_ts) AS last_attempt_at,
       count(*) FILTER (NOT settled) AS open_failures
FROM (
    SELECT DISTINCT match_id, scrape_run_id, created_ts, is_scrapped,
           bool_or(is_scrapped) OVER (PARTITION BY match_id ORDER BY created_ts DESC) AS settled
    FROM scrape_runs
    WHERE match_id IS NOT NULL AND is_scrapped IS NOT NULL
)
GROUP BY ALL
