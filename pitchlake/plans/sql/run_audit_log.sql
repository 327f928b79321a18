-- uses: plans/events_step
SELECT 'run-new' AS scrape_run_id, tournament_name AS tournaments, season_id, date, listed.match_id,
       CASE WHEN bool_or(status = 'saved') THEN true WHEN bool_or(status = 'failed') THEN false END
           AS is_scrapped,
       TIMESTAMP '2025-03-15 15:00:00' AS created_ts
FROM season_matches listed
JOIN seasons ON season_id = id
JOIN events_step done
    ON done.match_path = listed.match_path AND done.match_id IS NOT DISTINCT FROM listed.match_id
GROUP BY ALL
