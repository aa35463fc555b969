-- The pairs of genres that share tracks.
WITH listed AS (
    SELECT track_id, track_genre, count(*) OVER (PARTITION BY track_genre) AS size
    FROM tracks
    WHERE track_id IS NOT NULL
    GROUP BY track_id, track_genre
)
SELECT
    a.track_genre AS genre_a,
    b.track_genre AS genre_b,
    a.size AS tracks_a,
    b.size AS tracks_b,
    count(*) AS shared_tracks,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM listed AS a JOIN listed AS b ON a.track_id = b.track_id AND a.track_genre < b.track_genre
GROUP BY a.track_genre, b.track_genre, a.size, b.size
