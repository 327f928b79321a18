-- uses: plans/newest_captures plans/first_bodies extract/page_documents sources/starts
-- Every match of a known season, with what its start, the store and its page say about it.
SELECT match_id, match_path, page_events,
       match_path || '/events.json' IN (SELECT path FROM stored_objects) AS stored,
       CASE WHEN starttime != '' AND kickoff IS NULL THEN 'failed'
            WHEN kickoff >= TIMESTAMP '2025-03-15 15:00:00' THEN 'skipped' END AS by_time,
       if(page_events IS NULL, 'failed', 'saved') AS by_page,
       max(if(coalesce(by_time, by_page) = 'saved', {id: match_id, events: page_events}, NULL))
           OVER (PARTITION BY match_path) AS winner
FROM (SELECT DISTINCT match_id, match_path FROM season_matches SEMI JOIN seasons ON season_id = id)
LEFT JOIN starts USING (match_id)
LEFT JOIN (
    SELECT newest_captures.match_id, event_count AS page_events
    FROM newest_captures
    JOIN (SELECT capture_id, arg_max(url, pos) url FROM responses WHERE kind = 'live' GROUP BY ALL)
        USING (capture_id)
    JOIN first_bodies USING (capture_id, url)
    JOIN page_documents USING (capture_id, request_id)
    WHERE step = 'events'
) USING (match_id)
