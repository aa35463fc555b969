-- Explicit against other listings in each genre.
WITH sides AS (
    SELECT
        track_genre,
        nullif(count(*) FILTER (NOT explicit), 0) AS non_explicit_count,
        avg(popularity) FILTER (NOT explicit) AS non_explicit_avg,
        nullif(count(*) FILTER (explicit), 0) AS explicit_count,
        avg(popularity) FILTER (explicit) AS explicit_avg,
        nullif(round(corr(explicit::INT, popularity) FILTER (track_genre IS NOT NULL), 9), 'NaN')
            AS explicit_popularity_corr,
        explicit_avg - non_explicit_avg AS popularity_diff
    FROM tracks
    GROUP BY track_genre
)
SELECT *, CASE
    WHEN explicit_popularity_corr IS NULL THEN 'neutral'
    WHEN explicit_popularity_corr <= -0.25 THEN 'strong_negative'
    WHEN explicit_popularity_corr < -0.05 THEN 'weak_negative'
    WHEN explicit_popularity_corr < 0.05 THEN 'neutral'
    WHEN explicit_popularity_corr < 0.25 THEN 'weak_positive'
    ELSE 'strong_positive'
END AS explicit_effect
FROM sides
