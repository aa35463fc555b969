-- The sets of columns that are null or NaN together.
SELECT
    list_filter([
        if(track_id IS NULL, 'track_id', NULL),
        if(artists IS NULL, 'artists', NULL),
        if(album_name IS NULL, 'album_name', NULL),
        if(track_name IS NULL, 'track_name', NULL),
        if(popularity IS NULL, 'popularity', NULL),
        if(duration_ms IS NULL, 'duration_ms', NULL),
        if(explicit IS NULL, 'explicit', NULL),
        if(danceability IS NULL OR isnan(danceability), 'danceability', NULL),
        if(energy IS NULL OR isnan(energy), 'energy', NULL),
        if(key IS NULL, 'key', NULL),
        if(loudness IS NULL OR isnan(loudness), 'loudness', NULL),
        if(mode IS NULL, 'mode', NULL),
        if(speechiness IS NULL OR isnan(speechiness), 'speechiness', NULL),
        if(acousticness IS NULL OR isnan(acousticness), 'acousticness', NULL),
        if(instrumentalness IS NULL OR isnan(instrumentalness), 'instrumentalness', NULL),
        if(liveness IS NULL OR isnan(liveness), 'liveness', NULL),
        if(valence IS NULL OR isnan(valence), 'valence', NULL),
        if(tempo IS NULL OR isnan(tempo), 'tempo', NULL),
        if(time_signature IS NULL, 'time_signature', NULL),
        if(track_genre IS NULL, 'track_genre', NULL)
    ], lambda name: name IS NOT NULL) AS missing_columns,
    count(*) AS listing_count,
    min(number) AS first_number
FROM tracks
GROUP BY missing_columns
