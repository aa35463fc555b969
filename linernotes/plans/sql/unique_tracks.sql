-- One row per track, with its genres.
WITH summary AS (
    SELECT
        min(number) AS number,
        count(*) AS listing_count,
        list_sort(list_distinct(list(track_genre))) AS genres
    FROM tracks
    WHERE track_id IS NOT NULL
    GROUP BY track_id
)
SELECT
    track_id, number, artists, album_name, track_name, popularity, duration_ms, explicit,
    listing_count, genres
FROM summary JOIN tracks USING (number)
