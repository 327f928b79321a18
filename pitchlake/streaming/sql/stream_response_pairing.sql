-- uses: traffic/responses traffic/bodies
SELECT capture_id, pos, request_id, responses.url, strlen(body) AS body_bytes,
       epoch_us(fetched_at) // 1000 - timestamp AS lag_ms
FROM responses JOIN bodies USING (capture_id, request_id)
WHERE kind IN ('month', 'live') AND abs(epoch_us(fetched_at) - timestamp * 1000) <= 3600000000
