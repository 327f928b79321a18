-- uses: plans/season_months sources/latest_fixtures
SELECT id, unnest(coalesce(fresh, stored)),
       CASE WHEN stored IS NULL THEN 'inserted' WHEN fresh IS NULL THEN 'kept'
            WHEN fresh IS NOT DISTINCT FROM stored THEN 'unchanged' ELSE 'updated' END AS change
FROM (
    SELECT DISTINCT ON (id) (item ->> 'id')::BIGINT AS id,
           from_json(item, '{"starttime": "VARCHAR", "status": "VARCHAR",
                             "home_score": "INT", "away_score": "INT"}') AS fresh
    FROM season_months, unnest(matches) WITH ORDINALITY listed(item, place)
    WHERE id IS NOT NULL
    ORDER BY captured_at DESC, capture_id DESC, date DESC, place DESC
)
FULL JOIN (
    SELECT id, struct_pack(starttime, status, home_score, away_score) AS stored FROM latest_fixtures
) USING (id)
