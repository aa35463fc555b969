-- Fetched popularity per day and genre.
SELECT
    fetched_at::DATE AS fetch_day,
    track_genre,
    count(*) AS update_count,
    count(*) FILTER (published_at > fetched_at + INTERVAL 1 HOUR) AS late_count,
    avg(popularity) AS avg_popularity,
    max(popularity) AS max_popularity
FROM (SELECT DISTINCT * FROM track_updates)
WHERE NOT removed AND fetched_at IS NOT NULL AND track_genre IS NOT NULL
GROUP BY ALL
