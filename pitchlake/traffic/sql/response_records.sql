-- uses: traffic/responses traffic/bodies
SELECT capture_id, pos, request_id, url, status, mime_type,
       strlen(text) AS body_bytes, sha256(text) AS body_sha256
FROM (
    SELECT responses.*, params ->> '$.response.mimeType' AS mime_type,
           coalesce(params ->> '$.response.responseBody', body) AS text
    FROM responses JOIN bodies USING (capture_id, request_id)
)
