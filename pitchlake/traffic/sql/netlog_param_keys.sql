-- uses: traffic/readable_entries
SELECT method, item.key AS param, count(*) AS entries,
       count(*) FILTER (item.type = 'NULL') AS null_values,
       count(*) FILTER (item.type IN ('OBJECT', 'ARRAY')) AS nested_values,
       item.key IN ('event_timestamp', 'level', 'message', 'method', 'webview') AS clashes
FROM readable_entries, json_each(params) item
GROUP BY ALL
