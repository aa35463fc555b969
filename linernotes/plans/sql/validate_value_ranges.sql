-- Numeric values counted against their documented range.
WITH melted AS (
    FROM (
        SELECT number, COLUMNS([
            'popularity', 'duration_ms', 'danceability', 'energy', 'key', 'loudness', 'mode',
            'speechiness', 'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo',
            'time_signature'
        ])::DOUBLE
        FROM tracks
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (number))))
), judged AS (
    SELECT column_name, number, CASE
        WHEN value IS NULL THEN 'null'
        WHEN isnan(value) THEN 'nan'
        WHEN value < min_value AND NOT isnan(min_value) THEN 'below'
        WHEN value > max_value THEN 'above'
        ELSE 'valid'
    END AS verdict
    FROM melted JOIN column_rules USING (column_name)
)
SELECT
    column_name,
    count(*) FILTER (verdict = 'null') AS null_count,
    count(*) FILTER (verdict = 'nan') AS nan_count,
    count(*) FILTER (verdict = 'below') AS below_count,
    count(*) FILTER (verdict = 'above') AS above_count,
    count(*) FILTER (verdict = 'valid') AS valid_count,
    min(number) FILTER (verdict IN ('nan', 'below', 'above')) AS first_bad_number
FROM judged
GROUP BY column_name
