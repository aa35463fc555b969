-- Totals per genre, per family and overall.
WITH filed AS (
    FROM tracks LEFT JOIN genres USING (track_genre)
), levels AS (
    SELECT 'genre' AS level, * FROM filed
    UNION ALL BY NAME
    SELECT 'family' AS level, * EXCLUDE (track_genre) FROM filed
    UNION ALL BY NAME
    SELECT 'total' AS level, * EXCLUDE (track_genre, genre_family) FROM filed
)
SELECT
    level, genre_family, track_genre,
    count(*) AS listing_count,
    count(DISTINCT track_id) AS track_count,
    avg(popularity) AS avg_popularity,
    avg(explicit::INT) AS explicit_share
FROM levels
GROUP BY ALL
