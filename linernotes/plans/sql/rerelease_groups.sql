-- Tracks of one line-up and base title whose lengths chain within two seconds.
WITH recordings AS (
    SELECT
        track_id, popularity, duration_ms::BIGINT AS length,
        list_sort(string_split(artists, ';')) AS lineup,
        lower(trim(split_part(track_name, ' - ', 1), ' ')) AS title
    FROM tracks
    WHERE number IN (SELECT min(number) FROM tracks WHERE track_id IS NOT NULL GROUP BY track_id)
        AND artists IS NOT NULL AND track_name IS NOT NULL AND duration_ms IS NOT NULL
), gaps AS (
    SELECT *, length - lag(length) OVER (PARTITION BY lineup, title ORDER BY length) AS gap
    FROM recordings
), chains AS (
    SELECT
        *, count(*) FILTER (gap > 2000) OVER (PARTITION BY lineup, title ORDER BY length) AS chain
    FROM gaps
)
SELECT
    track_id,
    min(track_id) OVER linked AS group_id,
    count(*) OVER linked AS group_size,
    max(popularity) OVER linked AS best_popularity
FROM chains
WINDOW linked AS (PARTITION BY lineup, title, chain)
QUALIFY group_size > 1
