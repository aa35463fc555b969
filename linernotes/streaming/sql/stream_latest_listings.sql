-- The newest state of each listing in the feed.
WITH placeable AS (
    FROM track_updates
    WHERE track_id IS NOT NULL AND track_genre IS NOT NULL AND fetched_at IS NOT NULL
)
SELECT
    track_id, track_genre, update_id, fetched_at, removed, track_name, popularity,
    min(fetched_at) OVER listing AS first_fetched_at,
    max(popularity) FILTER (NOT removed) OVER listing AS peak_popularity
FROM placeable
WINDOW listing AS (PARTITION BY track_id, track_genre)
QUALIFY row_number() OVER (listing ORDER BY fetched_at DESC, update_id DESC) = 1
