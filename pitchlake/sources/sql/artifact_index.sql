SELECT match_path, nullif(piece.name, '') AS tournament_name, nullif(piece.season, '') AS season_id,
       nullif(piece.date, '') AS date, try_cast(piece.id AS BIGINT) AS match_id,
       strlen(content) AS size_bytes, modified_at
FROM (
    SELECT *, path[:-13] AS match_path,
           regexp_extract(match_path, '^([^/]+)/([^/]+)/([0-9]{6})/([0-9]{1,18})$',
                          ['name', 'season', 'date', 'id']) AS piece
    FROM stored_objects
    WHERE ends_with(path, '/events.json')
)
