-- The correlation of each pair of numeric columns and the explicit flag.
WITH melted AS (
    FROM (
        SELECT number, COLUMNS([
            'popularity', 'duration_ms', 'danceability', 'energy', 'key', 'loudness', 'mode',
            'speechiness', 'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo',
            'time_signature', 'explicit'
        ])::DOUBLE
        FROM tracks
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (number))))
), cleaned AS (
    SELECT *, if(isfinite(value), value, NULL) AS usable FROM melted
)
SELECT
    a.column_name AS column_a,
    b.column_name AS column_b,
    count(a.usable + b.usable) AS pair_count,
    nullif(round(corr(a.usable, b.usable), 9), 'NaN') AS correlation
FROM cleaned AS a JOIN cleaned AS b ON a.number = b.number AND a.column_name < b.column_name
GROUP BY ALL
