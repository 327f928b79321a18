-- uses: reports/audit_items
SELECT scrape_run_id, row_number() OVER so_far AS position,
       count(*) OVER (PARTITION BY scrape_run_id) AS total,
       count(*) FILTER (outcome = 'saved') OVER so_far AS saved,
       count(*) FILTER (outcome = 'skipped') OVER so_far AS skipped,
       count(*) FILTER (outcome = 'failed') OVER so_far AS failed
FROM audit_items
WINDOW so_far AS (
    PARTITION BY scrape_run_id ORDER BY season_id NULLS LAST, date NULLS LAST, match_id NULLS LAST
)
QUALIFY position % 50 = 0 OR position = total
