SELECT tournament_name, list_sort(list(DISTINCT id)) AS ids, count(DISTINCT id) AS season_count,
       count(*) - count(DISTINCT id) AS repeated_rows, count(DISTINCT run_id) AS run_count,
       max(if(regexp_full_match(id, '[0-9]{1,18}'), id, NULL)::BIGINT) AS current_id
FROM seasons
GROUP BY ALL
