-- uses: plans/match_states
SELECT match_id, match_path,
       coalesce(by_time, if(stored OR by_page = 'saved' AND match_id < winner.id, 'skipped', by_page))
           AS status,
       if(status = 'saved', page_events, NULL) AS event_count
FROM match_states
