SELECT *, string_split(season_prefix, '/')[-2] AS prefix_id, count(*) OVER run AS total,
       id IS NOT DISTINCT FROM
           (max(if(regexp_full_match(id, '[0-9]{1,18}'), id, NULL)::BIGINT) OVER run)::VARCHAR
           AS is_current
FROM (
    SELECT DISTINCT run_settings.run_id, id, season_prefix
    FROM run_settings JOIN seasons USING (tournament_name)
    WHERE coalesce(season_filter, '') IN ('', id)
)
WINDOW run AS (PARTITION BY run_id)
