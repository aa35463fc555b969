-- Acoustic or instrumental genres against speech-heavy ones.
WITH means AS (
    SELECT
        track_genre,
        avg(popularity) AS mean,
        avg(acousticness) > 0.8 OR avg(instrumentalness) > 0.8 AS is_instrumental,
        avg(speechiness) > 0.66 AS is_vocal
    FROM tracks
    WHERE popularity IS NOT NULL AND track_genre IS NOT NULL
    GROUP BY track_genre
), families(family, genre_count, genres, average) AS (
    SELECT 'instrumental_genres', count(*), list(track_genre), avg(mean)
    FROM means WHERE is_instrumental
    UNION ALL
    SELECT 'vocal_heavy_genres', count(*), list(track_genre), avg(mean)
    FROM means WHERE is_vocal
)
SELECT
    family,
    genre_count,
    coalesce(list_sort(genres), []) AS genres,
    round(average::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS average_popularity,
    CASE (SELECT sign(avg(mean) FILTER (is_instrumental) - avg(mean) FILTER (is_vocal)) FROM means)
        WHEN 1 THEN 'instrumental_higher'
        WHEN -1 THEN 'vocal_higher'
        WHEN 0 THEN 'equal'
        ELSE 'not_enough_data'
    END AS conclusion
FROM families
