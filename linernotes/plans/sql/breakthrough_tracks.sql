-- Hits on weak albums against the rest of their album.
WITH listed AS (
    SELECT *, avg(popularity) OVER (PARTITION BY album_name) AS avg_album_popularity
    FROM tracks
    WHERE album_name IS NOT NULL
), hits AS (
    FROM listed WHERE popularity > 80 AND avg_album_popularity < 50
), marked AS (
    SELECT *, EXISTS (FROM hits WHERE hits.track_id = listed.track_id) AS excluded FROM listed
), rest AS (
    SELECT
        album_name,
        avg(energy) AS avg_album_energy,
        avg(danceability) AS avg_album_danceability,
        avg(valence) AS avg_album_valence
    FROM marked
    WHERE NOT excluded
    GROUP BY album_name
)
SELECT
    track_id, album_name, track_name, popularity, avg_album_popularity,
    energy, avg_album_energy, energy - avg_album_energy AS energy_diff,
    danceability, avg_album_danceability,
    danceability - avg_album_danceability AS danceability_diff,
    valence, avg_album_valence, valence - avg_album_valence AS valence_diff
FROM hits LEFT JOIN rest USING (album_name)
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY number NULLS LAST) = 1
