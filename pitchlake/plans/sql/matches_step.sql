-- uses: plans/season_months
SELECT (item ->> 'id')::BIGINT AS match_id,
       regexp_replace(season_prefix, '/?$', '/') || date || '/' || coalesce(item ->> 'id', 'None')
           AS match_path,
       'https://stats.example/matches/' || coalesce(item ->> 'id', 'None') || '/live' AS match_url,
       date, season_id, item ->> 'starttime' AS starttime, 'run-new' AS run_id
FROM (
    SELECT season_id, season_prefix, date, unnest(matches) AS item
    FROM season_months ANTI JOIN season_matches USING (season_id, date)
)
