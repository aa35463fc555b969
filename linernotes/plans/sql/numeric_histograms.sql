-- Fixed-width histograms of the numeric columns.
WITH melted AS (
    FROM (
        SELECT rating, COLUMNS([
            'popularity', 'duration_ms', 'danceability', 'energy', 'key', 'loudness', 'mode',
            'speechiness', 'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo',
            'time_signature'
        ])::DOUBLE
        FROM (SELECT *, popularity AS rating FROM tracks)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (rating))))
)
SELECT
    column_name,
    try_cast(trunc(value / CASE
        WHEN column_name IN ('popularity', 'tempo') THEN 10
        WHEN column_name = 'duration_ms' THEN 60000
        WHEN column_name = 'loudness' THEN 5
        WHEN column_name IN ('key', 'mode', 'time_signature') THEN 1
        ELSE 0.1::DOUBLE
    END) AS BIGINT) AS bin_index,
    count(*) AS listing_count,
    avg(rating) AS avg_popularity
FROM melted
GROUP BY ALL
