-- The listings that the whole feed adds to the catalogue, drops from it or changes.
WITH versions AS (
    FROM track_updates
    WHERE track_id IS NOT NULL AND track_genre IS NOT NULL AND fetched_at IS NOT NULL
    UNION ALL BY NAME
    SELECT *, false AS removed FROM tracks WHERE track_id IS NOT NULL AND track_genre IS NOT NULL
), old AS (
    FROM versions
    WHERE number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id, track_genre ORDER BY number) = 1
), new AS (
    FROM versions
    QUALIFY NOT removed AND row_number() OVER (
        PARTITION BY track_id, track_genre
        ORDER BY fetched_at DESC NULLS LAST, update_id DESC, number
    ) = 1
)
SELECT
    track_id,
    track_genre,
    CASE
        WHEN old.removed IS NULL THEN 'added' WHEN new.removed IS NULL THEN 'dropped' ELSE 'changed'
    END AS change_kind,
    [name FOR name IN [
        if(old.acousticness IS DISTINCT FROM new.acousticness, 'acousticness', NULL),
        if(old.album_name IS DISTINCT FROM new.album_name, 'album_name', NULL),
        if(old.artists IS DISTINCT FROM new.artists, 'artists', NULL),
        if(old.danceability IS DISTINCT FROM new.danceability, 'danceability', NULL),
        if(old.duration_ms IS DISTINCT FROM new.duration_ms, 'duration_ms', NULL),
        if(old.energy IS DISTINCT FROM new.energy, 'energy', NULL),
        if(old.explicit IS DISTINCT FROM new.explicit, 'explicit', NULL),
        if(old.instrumentalness IS DISTINCT FROM new.instrumentalness, 'instrumentalness', NULL),
        if(old.key IS DISTINCT FROM new.key, 'key', NULL),
        if(old.liveness IS DISTINCT FROM new.liveness, 'liveness', NULL),
        if(old.loudness IS DISTINCT FROM new.loudness, 'loudness', NULL),
        if(old.mode IS DISTINCT FROM new.mode, 'mode', NULL),
        if(old.popularity IS DISTINCT FROM new.popularity, 'popularity', NULL),
        if(old.speechiness IS DISTINCT FROM new.speechiness, 'speechiness', NULL),
        if(old.tempo IS DISTINCT FROM new.tempo, 'tempo', NULL),
        if(old.time_signature IS DISTINCT FROM new.time_signature, 'time_signature', NULL),
        if(old.track_name IS DISTINCT FROM new.track_name, 'track_name', NULL),
        if(old.valence IS DISTINCT FROM new.valence, 'valence', NULL),
    ] IF name IS NOT NULL AND old.removed = new.removed] AS changed_columns,
    old.popularity AS old_popularity,
    new.popularity AS new_popularity
FROM old FULL JOIN new USING (track_id, track_genre)
WHERE change_kind <> 'changed' OR len(changed_columns) > 0
