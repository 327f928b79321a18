-- uses: plans/match_states extract/artifacts
SELECT match_states.match_id, match_path, coalesce(by_time, by_page) AS status,
       status = 'saved' AND stored AS replaced,
       coalesce(winner.events, artifacts.event_count) AS event_count
FROM match_states LEFT JOIN artifacts USING (match_path)
