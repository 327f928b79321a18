-- uses: traffic/readable_entries
SELECT capture_id, request_id,
       last(params ->> '$.request.url' ORDER BY pos) FILTER (send) AS url,
       count(*) FILTER (send) AS sends,
       first((params ->> '$.response.status')::INT ORDER BY pos) FILTER (answer) AS status,
       first(timestamp ORDER BY pos) FILTER (answer)
           - first(timestamp ORDER BY pos) FILTER (send) AS wait_ms,
       first((params ->> 'encodedDataLength')::BIGINT ORDER BY pos) FILTER (finish) AS size_bytes,
       if(bool_or(failure), 'failed', if(bool_or(finish), 'finished', 'open')) AS outcome
FROM (
    SELECT *, params ->> 'requestId' AS request_id,
           method = 'Network.requestWillBeSent' AS send,
           method = 'Network.responseReceived' AS answer,
           method = 'Network.loadingFinished' AS finish,
           method = 'Network.loadingFailed' AS failure
    FROM readable_entries
)
WHERE request_id IS NOT NULL AND (send OR answer OR finish OR failure)
GROUP BY ALL
