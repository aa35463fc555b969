-- Each genre's ranges of tempo, the most popular one marked.
SELECT
    track_genre,
    CASE WHEN tempo < 100 THEN 'low' WHEN tempo <= 120 THEN 'mid' ELSE 'high' END AS tempo_range,
    count(*) AS song_count,
    count(*) / sum(count(*)) OVER genre AS genre_share,
    avg(popularity) AS avg_popularity,
    count(popularity) > 0 AND row_number() OVER (
        genre ORDER BY avg(popularity) DESC NULLS LAST, min(tempo) NULLS LAST
    ) = 1 AS is_best
FROM tracks
WHERE track_genre IS NOT NULL
GROUP BY track_genre, tempo_range
WINDOW genre AS (PARTITION BY track_genre)
