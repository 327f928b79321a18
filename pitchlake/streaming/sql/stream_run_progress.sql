-- uses: reports/audit_items
SELECT scrape_run_id, count(*) FILTER (outcome = 'saved') AS saved,
       count(*) FILTER (outcome = 'skipped') AS skipped,
       count(*) FILTER (outcome = 'failed') AS failed, max(created_ts) AS last_attempt_at
FROM audit_items
GROUP BY ALL
