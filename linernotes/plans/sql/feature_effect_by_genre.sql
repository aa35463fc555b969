-- The correlation of each feature with popularity in each genre.
WITH melted AS (
    FROM (
        SELECT track_genre, popularity, COLUMNS([
            'duration_ms', 'danceability', 'energy', 'loudness', 'speechiness', 'acousticness',
            'instrumentalness', 'liveness', 'valence', 'tempo'
        ])::DOUBLE
        FROM tracks
    ) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (COLUMNS(* EXCLUDE (track_genre, popularity)))
    )
), correlated AS (
    SELECT
        track_genre,
        column_name AS feature,
        count(popularity) FILTER (isfinite(value)) AS pair_count,
        nullif(round(corr(value, popularity) FILTER (isfinite(value)), 9), 'NaN') AS correlation
    FROM melted
    WHERE track_genre IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE
    WHEN correlation IS NULL THEN 'neutral'
    WHEN correlation <= -0.25 THEN 'strong_negative'
    WHEN correlation < -0.05 THEN 'weak_negative'
    WHEN correlation < 0.05 THEN 'neutral'
    WHEN correlation < 0.25 THEN 'weak_positive'
    ELSE 'strong_positive'
END AS effect
FROM correlated
