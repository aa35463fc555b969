-- Values beyond the fences of their genre's middle half.
WITH melted AS (
    FROM (
        SELECT number, track_genre, COLUMNS([
            'popularity', 'duration_ms', 'loudness', 'tempo'
        ])::DOUBLE
        FROM tracks
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (number, track_genre))))
), usable AS (
    FROM melted WHERE isfinite(value)
), quartiles AS (
    SELECT
        track_genre, column_name, quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.75) AS q3
    FROM usable
    GROUP BY ALL
)
SELECT
    number, column_name, track_genre, value,
    q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence,
    if(value < q1, 'low', 'high') AS side
FROM usable JOIN quartiles USING (track_genre, column_name)
WHERE value NOT BETWEEN lower_fence AND upper_fence
