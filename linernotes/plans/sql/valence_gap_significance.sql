-- Welch's test of the valence gap at each level of popularity.
WITH used AS (
    SELECT trunc(popularity / 10)::INT * 10 AS popularity_bin, explicit, valence::DOUBLE AS valence
    FROM tracks
    WHERE track_id IS NOT NULL AND popularity IS NOT NULL AND explicit IS NOT NULL
        AND isfinite(valence)
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY number) = 1
)
SELECT
    popularity_bin,
    count(*) FILTER (explicit) AS explicit_count,
    count(*) FILTER (NOT explicit) AS non_explicit_count,
    avg(valence) FILTER (explicit) - avg(valence) FILTER (NOT explicit) AS valence_diff,
    sqrt(
        var_samp(valence) FILTER (explicit) / explicit_count
        + var_samp(valence) FILTER (NOT explicit) / non_explicit_count
    ) AS standard_error,
    valence_diff / nullif(standard_error, 0) AS t_statistic,
    sign(valence_diff) = (
        SELECT sign(avg(valence) FILTER (explicit) - avg(valence) FILTER (NOT explicit)) FROM used
    ) AS agrees_with_overall
FROM used
GROUP BY popularity_bin
