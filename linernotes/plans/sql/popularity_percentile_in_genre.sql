-- Each listing's standing in its genre.
SELECT
    number, track_genre, popularity,
    count(*) OVER genre AS genre_size,
    rank() OVER (genre ORDER BY popularity DESC) AS genre_rank,
    cume_dist() OVER (genre ORDER BY popularity) AS percentile
FROM tracks
WHERE track_genre IS NOT NULL AND popularity IS NOT NULL
WINDOW genre AS (PARTITION BY track_genre)
