-- Each genre's ten listings that gained most between their first and last rated fetch.
WITH placed AS (
    FROM track_updates
    WHERE track_id IS NOT NULL AND track_genre IS NOT NULL AND fetched_at IS NOT NULL
    QUALIFY NOT first(removed) OVER (
        PARTITION BY track_id, track_genre ORDER BY fetched_at DESC, update_id DESC
    )
), gains AS (
    SELECT
        track_genre,
        track_id,
        min(fetched_at) AS first_fetched_at,
        max(fetched_at) AS last_fetched_at,
        last(popularity ORDER BY fetched_at, update_id) AS last_popularity,
        last_popularity - first(popularity ORDER BY fetched_at, update_id) AS popularity_gain
    FROM placed
    WHERE NOT removed AND popularity BETWEEN 1 AND 100
    GROUP BY track_genre, track_id
)
SELECT
    track_genre,
    row_number() OVER (
        PARTITION BY track_genre ORDER BY popularity_gain DESC, track_id
    )::INT AS rise_rank,
    track_id,
    first_fetched_at,
    last_fetched_at,
    last_popularity AS popularity,
    popularity_gain
FROM gains
WHERE popularity_gain > 0
QUALIFY rise_rank <= 10
