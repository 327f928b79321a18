SELECT DISTINCT ON (step, subject) *
FROM (
    SELECT *, CASE step WHEN 'seasons' THEN tournament_name WHEN 'matches' THEN season_id
                        WHEN 'events' THEN match_id::VARCHAR END AS subject
    FROM captures
)
WHERE subject IS NOT NULL
ORDER BY captured_at DESC, capture_id DESC
