-- Explicit against other listings per genre, by their newest update.
WITH placeable AS (
    FROM track_updates
    WHERE track_id IS NOT NULL AND track_genre IS NOT NULL AND fetched_at IS NOT NULL
), newest AS (
    FROM placeable
    QUALIFY row_number() OVER (
        PARTITION BY track_id, track_genre ORDER BY fetched_at DESC, update_id DESC
    ) = 1
)
SELECT
    track_genre,
    count(*) FILTER (NOT explicit) AS non_explicit_count,
    count(*) FILTER (explicit) AS explicit_count,
    avg(popularity) FILTER (NOT explicit) AS non_explicit_avg,
    avg(popularity) FILTER (explicit) AS explicit_avg,
    nullif(round(corr(explicit::INT, popularity), 9), 'NaN') AS explicit_popularity_corr
FROM newest
WHERE NOT removed AND explicit IS NOT NULL AND popularity IS NOT NULL
GROUP BY track_genre
