-- uses: traffic/bodies
-- The options of the season selector in any body.
SELECT *, CASE WHEN season_id IS NULL OR start_year IS NULL THEN 'failed'
               WHEN start_year < 2013 THEN 'too_old' ELSE 'kept' END AS verdict
FROM (
    SELECT capture_id, request_id, url, (place - 1)::INT AS option_pos,
           nullif(regexp_extract(regexp_extract(item, '(?i)\svalue\s*=\s*["'']([^"'']*)', 1),
                                 'Seasons/([^/]*)', 1), '') AS season_id,
           try_cast(regexp_extract(replace(item, '&nbsp;', ' '),
                                   '^[^>]*>[\s\pZ]*(\d+)[\s\pZ]*(/|<|$)', 1) AS INT) AS start_year
    FROM bodies, unnest(regexp_split_to_array(
        regexp_extract(
            body, '(?s)<(?i:select[^>]*\sid)=["'']seasons["''][^>]*>(.*?)(?i:</select)', 1),
        '(?i)<option')[2:]) WITH ORDINALITY options(item, place)
)
