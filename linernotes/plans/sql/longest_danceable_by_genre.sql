-- Each genre's ten longest highly danceable tracks.
WITH means AS (
    SELECT track_genre, avg(popularity) AS mean FROM tracks GROUP BY track_genre
), danceable AS (
    FROM tracks
    WHERE track_id IS NOT NULL AND duration_ms IS NOT NULL
        AND isfinite(danceability) AND danceability::DOUBLE > 0.8::DOUBLE
    QUALIFY row_number() OVER (
        PARTITION BY track_genre, track_id ORDER BY duration_ms DESC, number
    ) = 1
)
SELECT
    track_genre,
    (row_number() OVER (PARTITION BY track_genre ORDER BY duration_ms DESC, number))::INT
        AS length_rank,
    track_id, track_name, duration_ms, popularity,
    mean AS avg_genre_popularity,
    popularity - mean AS popularity_diff
FROM danceable JOIN means USING (track_genre)
QUALIFY length_rank <= 10
