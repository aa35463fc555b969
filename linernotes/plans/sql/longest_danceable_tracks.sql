-- The ten longest highly danceable listings against their genre.
WITH means AS (
    SELECT track_genre, avg(popularity) AS mean FROM tracks GROUP BY track_genre
)
SELECT
    number, track_name, track_genre,
    round(duration_ms / 60) / 1000 AS duration_min,
    round(danceability::DOUBLE, 3)::FLOAT AS danceability,
    popularity,
    round(mean::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS avg_genre_popularity,
    popularity - mean AS popularity_diff,
    popularity > mean AS is_more_popular_than_genre_avg
FROM tracks LEFT JOIN means USING (track_genre)
WHERE tracks.danceability::DOUBLE > 0.8::DOUBLE
ORDER BY duration_ms DESC NULLS LAST, number
LIMIT 10
