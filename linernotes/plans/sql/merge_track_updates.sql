-- The catalogue after the whole feed.
WITH placeable AS (
    FROM track_updates
    WHERE track_id IS NOT NULL AND track_genre IS NOT NULL AND fetched_at IS NOT NULL
), versions AS (
    FROM placeable
    UNION ALL BY NAME
    SELECT *, false AS removed FROM tracks WHERE track_id IS NOT NULL AND track_genre IS NOT NULL
)
SELECT * EXCLUDE (update_id, fetched_at, published_at, removed, number), update_id AS last_update_id
FROM versions
QUALIFY NOT removed AND row_number() OVER (
    PARTITION BY track_id, track_genre ORDER BY fetched_at DESC NULLS LAST, update_id DESC, number
) = 1
