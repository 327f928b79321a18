-- uses: extract/current_events
SELECT match_id, possession::BIGINT AS possession, team_id, min(clock) AS start_second,
       max(clock) AS end_second, count(*) AS events, count(*) FILTER (type = 'Pass') AS passes,
       first(x ORDER BY place) AS start_x,
       CASE WHEN last(type ORDER BY place) = 'Goal' THEN 'goal'
            WHEN last(is_shot ORDER BY place) THEN 'shot'
            WHEN max(place) = max(total) THEN 'end' ELSE 'lost' END AS ending
FROM (
    SELECT *, 1 + count(*) FILTER (begins) OVER (PARTITION BY match_id ORDER BY place) AS possession
    FROM (
        SELECT *, row_number() OVER play AS place, count(*) OVER (PARTITION BY match_id) AS total,
               lag(is_shot) OVER play OR lag(team_id) OVER play != team_id AS begins
        FROM (
            SELECT *, 60 * minute::BIGINT + second AS clock FROM current_events
            QUALIFY event_id IS NULL OR event_pos = min(event_pos) OVER (PARTITION BY match_id, event_id)
        )
        WHERE clock IS NOT NULL AND team_id IS NOT NULL
        WINDOW play AS (PARTITION BY match_id ORDER BY clock, event_pos)
    )
)
GROUP BY match_id, possession, team_id
