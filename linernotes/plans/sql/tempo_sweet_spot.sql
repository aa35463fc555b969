-- Popularity by range of tempo in the five most popular genres.
WITH leaders AS (
    SELECT track_genre, avg(popularity) AS avg_genre_popularity
    FROM tracks
    GROUP BY track_genre
    ORDER BY avg_genre_popularity DESC NULLS LAST, track_genre NULLS LAST
    LIMIT 5
)
SELECT
    track_genre,
    CASE WHEN tempo < 100 THEN 'low' WHEN tempo <= 120 THEN 'mid' ELSE 'high' END AS tempo_range,
    avg_genre_popularity,
    count(*) AS song_count,
    avg(popularity) AS avg_song_popularity
FROM tracks JOIN leaders USING (track_genre)
GROUP BY ALL
