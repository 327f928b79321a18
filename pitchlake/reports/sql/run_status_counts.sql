-- uses: reports/audit_items
SELECT run_id, tournament_name, saved, skipped, failed,
       (SELECT count(DISTINCT created_ts) FROM scrape_runs WHERE scrape_run_id = run_id)
           AS attempts,
       failed / nullif(saved + failed, 0) AS failure_rate
FROM (
    SELECT coalesce(run_id, scrape_run_id) AS run_id, tournament_name,
           count(*) FILTER (outcome = 'saved') AS saved,
           count(*) FILTER (outcome = 'skipped') AS skipped,
           count(*) FILTER (outcome = 'failed') AS failed
    FROM run_settings FULL JOIN audit_items ON run_id = scrape_run_id
    GROUP BY ALL
)
