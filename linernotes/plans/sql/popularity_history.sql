-- The periods in which a listing kept one popularity.
WITH placeable AS (
    FROM track_updates
    WHERE track_id IS NOT NULL AND track_genre IS NOT NULL AND fetched_at IS NOT NULL
), kept AS (
    SELECT *, if(removed, 'withdrawn', coalesce(popularity::VARCHAR, 'unknown')) AS state
    FROM placeable
    QUALIFY row_number() OVER (
        PARTITION BY track_id, track_genre, fetched_at ORDER BY update_id DESC
    ) = 1
), starts AS (
    SELECT *, count(*) OVER (listing ORDER BY fetched_at DESC) AS remaining
    FROM kept
    WINDOW listing AS (PARTITION BY track_id, track_genre)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (listing ORDER BY fetched_at)
)
SELECT
    track_id,
    track_genre,
    fetched_at AS valid_from,
    lead(fetched_at) OVER in_time AS valid_to,
    popularity,
    remaining - lead(remaining, 1, 0) OVER in_time AS fetch_count
FROM starts
WINDOW in_time AS (PARTITION BY track_id, track_genre ORDER BY fetched_at)
QUALIFY NOT removed
