-- Each genre's size and mean popularity on each day of the feed.
WITH placeable AS (
    FROM track_updates
    WHERE track_id IS NOT NULL AND track_genre IS NOT NULL AND fetched_at IS NOT NULL
), versions AS (
    FROM placeable
    UNION ALL BY NAME
    SELECT *, false AS removed FROM tracks WHERE track_id IS NOT NULL AND track_genre IS NOT NULL
), days AS (
    SELECT DISTINCT published_at::DATE AS report_day FROM track_updates
), present AS (
    SELECT report_day, track_genre, popularity
    FROM versions JOIN days ON published_at IS NULL OR published_at::DATE <= report_day
    QUALIFY NOT removed AND row_number() OVER (
        PARTITION BY report_day, track_id, track_genre
        ORDER BY fetched_at DESC NULLS LAST, update_id DESC, number
    ) = 1
)
SELECT report_day, track_genre, count(*) AS listing_count, avg(popularity) AS avg_popularity
FROM present
GROUP BY ALL
