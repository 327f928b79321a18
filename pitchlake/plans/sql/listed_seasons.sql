-- uses: plans/newest_captures plans/first_bodies extract/page_options
-- The seasons to keep from each tournament's newest page, unless one of its options is bad.
SELECT DISTINCT tournament_name, options.season_id AS id,
       page_url || '/Seasons/' || options.season_id AS url,
       tournament_name || '/' || options.season_id || '/' AS season_prefix,
       tournament_name || '/' AS tournament_prefix, 'run-new' AS run_id
FROM newest_captures
JOIN (SELECT capture_id, arg_min(request_id, pos) AS request_id
      FROM first_bodies WHERE kind = 'season' GROUP BY ALL) USING (capture_id)
JOIN page_options options USING (capture_id, request_id)
WHERE step = 'seasons'
QUALIFY verdict = 'kept' AND NOT bool_or(verdict = 'failed') OVER (PARTITION BY capture_id)
