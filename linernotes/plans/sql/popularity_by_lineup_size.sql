-- Listings against their genre, by the number of artists they credit.
WITH compared AS (
    SELECT *, popularity - avg(popularity) OVER (PARTITION BY track_genre) AS genre_diff
    FROM tracks
    WHERE track_genre IS NOT NULL AND popularity IS NOT NULL
)
SELECT
    list_unique([name FOR name IN string_split(artists, ';') IF name <> ''])::INT AS artist_count,
    count(*) AS listing_count,
    avg(popularity) AS avg_popularity,
    avg(genre_diff) AS avg_genre_diff,
    stddev_samp(genre_diff) / sqrt(count(*)) AS standard_error
FROM compared
WHERE artist_count > 0
GROUP BY artist_count
