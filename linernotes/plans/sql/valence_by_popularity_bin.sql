-- Valence of explicit and other listings by level of popularity.
SELECT
    trunc(popularity / 10)::INT * 10 AS popularity_bin,
    nullif(count(*) FILTER (NOT explicit), 0) AS non_explicit_count,
    avg(valence) FILTER (NOT explicit) AS avg_valence_non_explicit,
    nullif(count(*) FILTER (explicit), 0) AS explicit_count,
    avg(valence) FILTER (explicit) AS avg_valence_explicit,
    avg_valence_explicit - avg_valence_non_explicit AS valence_diff
FROM tracks
GROUP BY popularity_bin
