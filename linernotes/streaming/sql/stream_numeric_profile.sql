-- The numeric profile once all listings have arrived.
WITH melted AS (
    FROM (
        SELECT COLUMNS([
            'popularity', 'duration_ms', 'danceability', 'energy', 'key', 'loudness', 'mode',
            'speechiness', 'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo',
            'time_signature'
        ])::DOUBLE
        FROM tracks
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), cleaned AS (
    SELECT *, if(isfinite(value), value, NULL) AS usable FROM melted
)
SELECT
    column_name,
    count(*) - count(value) AS null_count,
    count(value) - count(usable) AS non_finite_count,
    count(usable) AS value_count,
    avg(usable) AS mean,
    stddev_samp(usable) AS stddev,
    min(usable) AS min_value,
    max(usable) AS max_value
FROM cleaned
GROUP BY column_name
