-- uses: traffic/bodies
-- The match document in any body. Bare keys and single-quoted digits are repaired by pattern.
SELECT *, try_cast(
    regexp_replace(regexp_replace(
        regexp_extract(regexp_replace(script, '[\s\pZ]+', ' ', 'g'), '"args"\] = (.*?);? ?$', 1),
        '([{,]) (match\w+|formation\w+):', '\1"\2":', 'g'), '''(\d+)''', '"\1"', 'g')
    AS JSON) AS doc,
    (doc ->> 'matchId')::BIGINT AS match_id,
    if(doc IS NULL, NULL, coalesce(json_array_length(doc, '$.matchCentreData.events'), 0))::BIGINT
        AS event_count
FROM (
    SELECT * EXCLUDE (body),
           [s FOR s IN regexp_extract_all(body, '(?is)<script[^>]*>(.*?)</script>', 1)
              IF contains(s, 'require.config.params["args"]')][1] AS script
    FROM bodies
)
