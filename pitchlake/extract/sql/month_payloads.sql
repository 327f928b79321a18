-- Every body of a month URL once, with its JSON and the matches in it.
SELECT *, try_cast(body AS JSON) AS doc, doc -> '$.tournaments[0].matches[*]' AS matches,
       nullif(regexp_extract(url, 'd=([0-9]{6})', 1), '') AS date
FROM (SELECT DISTINCT * FROM response_bodies)
WHERE url LIKE 'https://stats.example/tournaments/%&isAggregate=false'
