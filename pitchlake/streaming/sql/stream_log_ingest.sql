-- uses: traffic/responses
SELECT capture_id, pos, run_id, timestamp AS event_timestamp, request_id, url, status FROM responses
