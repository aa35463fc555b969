-- Highly danceable listings against their genre, by whole minutes of length.
WITH compared AS (
    SELECT *, popularity - avg(popularity) OVER (PARTITION BY track_genre) AS genre_diff
    FROM tracks
    WHERE track_genre IS NOT NULL AND popularity IS NOT NULL
)
SELECT
    (duration_ms // 60000)::BIGINT AS whole_minutes,
    count(*) AS listing_count,
    avg(popularity) AS avg_popularity,
    avg(genre_diff) AS avg_genre_diff,
    stddev_samp(genre_diff) / sqrt(count(*)) AS standard_error
FROM compared
WHERE isfinite(danceability) AND danceability::DOUBLE > 0.8::DOUBLE AND duration_ms > 0
GROUP BY whole_minutes
