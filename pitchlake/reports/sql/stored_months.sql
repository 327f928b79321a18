SELECT season_id, months, matches,
       coalesce([m FOR m IN [strftime(d, '%Y%m') FOR d IN range(low, high, INTERVAL 1 MONTH)]
                 IF NOT list_contains(months, m)], []) AS missing_months
FROM (
    SELECT season_id, list_sort(list(DISTINCT date)) AS months, count(DISTINCT match_id) AS matches,
           min(opening) AS low, max(opening) AS high
    FROM (
        SELECT *, try_strptime(regexp_extract(date, '^(19|20)[0-9]{4}$'), '%Y%m') AS opening
        FROM season_matches
    )
    GROUP BY ALL
)
