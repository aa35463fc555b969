-- How breakthroughs as a whole differ from their albums.
WITH listed AS (
    SELECT *, avg(popularity) OVER (PARTITION BY album_name) AS avg_album_popularity
    FROM tracks
    WHERE album_name IS NOT NULL
), hits AS (
    FROM listed WHERE popularity > 80 AND avg_album_popularity < 50
), marked AS (
    SELECT *, EXISTS (FROM hits WHERE hits.track_id = listed.track_id) AS excluded FROM listed
), melted AS (
    FROM (
        SELECT number, album_name, excluded, COLUMNS([
            'danceability', 'energy', 'loudness', 'speechiness', 'acousticness', 'instrumentalness',
            'liveness', 'valence', 'tempo'
        ])::DOUBLE
        FROM marked
    ) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (number, album_name, excluded)))
    )
), compared AS (
    SELECT column_name, CASE
        WHEN isfinite(value) AND number IN (SELECT min(number) FROM hits GROUP BY track_id)
        THEN value - avg(value) FILTER (isfinite(value) AND NOT excluded)
            OVER (PARTITION BY album_name, column_name)
    END AS difference
    FROM melted
)
SELECT
    column_name AS feature,
    count(difference) AS hit_count,
    count(*) FILTER (difference > 0) AS above_count,
    count(*) FILTER (difference < 0) AS below_count,
    avg(difference) AS avg_diff,
    stddev_samp(difference) AS stddev_diff
FROM compared
GROUP BY column_name
