-- All genres by mean popularity.
SELECT
    track_genre,
    count(*) AS listing_count,
    avg(popularity) AS avg_popularity,
    (row_number() OVER (ORDER BY avg(popularity) DESC NULLS LAST, track_genre NULLS LAST))::INT
        AS genre_rank
FROM tracks
GROUP BY track_genre
