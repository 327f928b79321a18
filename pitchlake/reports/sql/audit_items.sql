SELECT scrape_run_id, season_id, date, match_id, max(created_ts) AS created_ts,
       CASE WHEN bool_or(is_scrapped) THEN 'saved' WHEN bool_or(NOT is_scrapped) THEN 'failed'
            ELSE 'skipped' END AS outcome
FROM scrape_runs
GROUP BY ALL
