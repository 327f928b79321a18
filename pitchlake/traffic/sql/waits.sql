-- uses: traffic/responses
-- The wait of every request that was sent before it was answered.
SELECT resource_type, answered - sent AS wait
FROM (
    SELECT capture_id, request_id, arg_min(timestamp, pos) AS answered,
           first(params ->> 'type' ORDER BY pos) AS resource_type
    FROM responses GROUP BY ALL
)
JOIN (
    SELECT capture_id, params ->> 'requestId' AS request_id, arg_min(timestamp, pos) AS sent
    FROM readable_entries WHERE method = 'Network.requestWillBeSent' GROUP BY ALL
) USING (capture_id, request_id)
WHERE answered >= sent
