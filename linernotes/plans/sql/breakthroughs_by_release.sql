-- Hits on weak releases, each track counted once.
WITH release_tracks AS (
    SELECT *, split_part(artists, ';', 1) AS lead_artist, coalesce(popularity > 80, false) AS is_hit
    FROM tracks
    WHERE track_id IS NOT NULL AND artists IS NOT NULL AND album_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lead_artist, album_name, track_id ORDER BY number) = 1
)
SELECT
    lead_artist, album_name, track_id, track_name, popularity,
    count(*) OVER whole AS release_tracks,
    avg(popularity) OVER whole AS avg_release_popularity,
    if(isfinite(energy), energy, NULL) - avg(energy)
        FILTER (isfinite(energy) AND NOT is_hit) OVER whole AS energy_diff,
    if(isfinite(danceability), danceability, NULL) - avg(danceability)
        FILTER (isfinite(danceability) AND NOT is_hit) OVER whole AS danceability_diff,
    if(isfinite(valence), valence, NULL) - avg(valence)
        FILTER (isfinite(valence) AND NOT is_hit) OVER whole AS valence_diff
FROM release_tracks
WINDOW whole AS (PARTITION BY lead_artist, album_name)
QUALIFY is_hit AND avg_release_popularity < 50
