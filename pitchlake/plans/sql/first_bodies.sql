-- uses: traffic/responses traffic/bodies
-- Per capture and URL, the first response that has a body.
SELECT DISTINCT ON (capture_id, responses.url)
       capture_id, responses.url, kind, pos, request_id, body
FROM responses JOIN bodies USING (capture_id, request_id)
ORDER BY pos
