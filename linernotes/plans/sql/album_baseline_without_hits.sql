-- Each album's sound without its breakthrough tracks.
WITH listed AS (
    SELECT *, avg(popularity) OVER (PARTITION BY album_name) AS avg_album_popularity
    FROM tracks
    WHERE album_name IS NOT NULL
), hits AS (
    FROM listed WHERE popularity > 80 AND avg_album_popularity < 50
), marked AS (
    SELECT *, EXISTS (FROM hits WHERE hits.track_id = listed.track_id) AS excluded FROM listed
)
SELECT
    album_name,
    count(*) FILTER (NOT excluded) AS kept_count,
    count(*) FILTER (excluded) AS excluded_count,
    avg(energy) FILTER (NOT excluded) AS avg_energy,
    avg(danceability) FILTER (NOT excluded) AS avg_danceability,
    avg(valence) FILTER (NOT excluded) AS avg_valence
FROM marked
GROUP BY album_name
