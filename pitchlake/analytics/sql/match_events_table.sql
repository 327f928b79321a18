-- uses: extract/current_events
SELECT * EXCLUDE (receiver_id, tags, is_shot) FROM current_events
