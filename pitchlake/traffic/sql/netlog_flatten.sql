-- uses: traffic/readable_entries
SELECT capture_id, pos, timestamp AS event_timestamp,
       if(json_exists(params, 'level'), params ->> 'level', level) AS level,
       if(json_exists(params, 'method'), params ->> 'method', method) AS method,
       if(json_exists(params, 'webview'), params ->> 'webview', doc ->> '$.message.webview')
           AS webview,
       params ->> 'requestId' AS request_id,
       params ->> '$.response.url' AS response_url,
       (params ->> '$.response.status')::INT AS response_status,
       len(json_keys(params))::INT AS param_count
FROM readable_entries
