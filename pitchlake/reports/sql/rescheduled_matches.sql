SELECT id, row_number() OVER (PARTITION BY id ORDER BY written_at, run_id, pos) AS change_no,
       old_start, starttime AS new_start,
       date_diff('second', old_start::TIMESTAMP, starttime::TIMESTAMP) AS shift_seconds, run_id,
       old_start[:7] != starttime[:7] AS month_changed
FROM (
    SELECT *, lag(starttime) OVER (PARTITION BY id ORDER BY written_at, run_id, pos) AS old_start
    FROM monthly_matches
    WHERE id IS NOT NULL
      AND strftime(try_cast(starttime AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = starttime
)
WHERE old_start != starttime
