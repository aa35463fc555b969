-- Each numeric column within each genre, and against the whole catalogue.
WITH melted AS (
    FROM (
        SELECT track_genre, COLUMNS([
            'popularity', 'duration_ms', 'danceability', 'energy', 'key', 'loudness', 'mode',
            'speechiness', 'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo',
            'time_signature'
        ])::DOUBLE
        FROM tracks
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (track_genre))))
), cleaned AS (
    SELECT *, if(isfinite(value), value, NULL) AS usable FROM melted
), overall AS (
    SELECT column_name, avg(usable) AS centre, nullif(stddev_samp(usable), 0) AS spread
    FROM cleaned
    GROUP BY column_name
)
SELECT
    track_genre,
    column_name,
    count(usable) AS value_count,
    count(*) - count(usable) AS missing_count,
    avg(usable) AS mean,
    stddev_samp(usable) AS stddev,
    min(usable) AS min_value,
    max(usable) AS max_value,
    (mean - centre) / spread AS standard_score
FROM cleaned JOIN overall USING (column_name)
GROUP BY track_genre, column_name, centre, spread
