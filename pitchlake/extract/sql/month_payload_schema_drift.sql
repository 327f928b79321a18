-- uses: extract/month_payloads
SELECT part.key AS field,
       CASE WHEN part.type = 'VARCHAR' THEN 'string'
            WHEN part.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(part.type) END AS json_type,
       count(*) AS matches, count(DISTINCT (capture_id, request_id)) AS payloads,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT capture_id, request_id, fetched_at, unnest(matches) AS item FROM month_payloads),
     json_each(item) part
GROUP BY ALL
