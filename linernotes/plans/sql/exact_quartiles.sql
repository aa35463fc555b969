-- Interpolated quartiles of the finite values of each numeric column.
WITH melted AS (
    FROM (
        SELECT COLUMNS([
            'popularity', 'duration_ms', 'danceability', 'energy', 'key', 'loudness', 'mode',
            'speechiness', 'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo',
            'time_signature'
        ])::DOUBLE
        FROM tracks
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(*) FILTER (isfinite(value)) AS value_count,
    quantile_cont(value, 0.25) FILTER (isfinite(value)) AS q1,
    quantile_cont(value, 0.5) FILTER (isfinite(value)) AS median,
    quantile_cont(value, 0.75) FILTER (isfinite(value)) AS q3,
    q3 - q1 AS iqr
FROM melted
GROUP BY column_name
