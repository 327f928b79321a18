-- Every entry once whose message is JSON with a params object.
SELECT *, doc ->> '$.message.method' AS method, doc -> '$.message.params' AS params
FROM (SELECT DISTINCT *, try_cast(message AS JSON) AS doc FROM network_log)
WHERE json_type(doc, '$.message.params') = 'OBJECT'
