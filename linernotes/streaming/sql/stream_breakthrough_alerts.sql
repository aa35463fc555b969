-- The updates that show a hit on a weak album.
WITH albums AS (
    SELECT album_name, avg(popularity) AS avg_album_popularity FROM tracks GROUP BY album_name
)
SELECT DISTINCT
    update_id, fetched_at, track_id, album_name, popularity, avg_album_popularity,
    NOT EXISTS (
        FROM tracks WHERE tracks.track_id = track_updates.track_id AND tracks.popularity > 80
    ) AS is_new_hit
FROM track_updates JOIN albums USING (album_name)
WHERE NOT removed AND track_id IS NOT NULL AND popularity > 80 AND avg_album_popularity < 50
