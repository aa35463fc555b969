-- A one-way analysis of variance of popularity across each genre's ranges of tempo, and a t-test
-- of the best range against the runner-up. The p-values are the exact finite series.
WITH used AS (
    SELECT
        track_genre,
        popularity,
        CASE WHEN tempo < 100 THEN 1 WHEN tempo <= 120 THEN 2 ELSE 3 END AS band
    FROM tracks
    WHERE track_id IS NOT NULL AND track_genre IS NOT NULL AND popularity IS NOT NULL
        AND isfinite(tempo) AND tempo > 0
    QUALIFY row_number() OVER (PARTITION BY track_id, track_genre ORDER BY number) = 1
), compared AS (
    SELECT
        *,
        avg(popularity) OVER (PARTITION BY track_genre, band) AS band_mean,
        avg(popularity) OVER (PARTITION BY track_genre) AS genre_mean
    FROM used
), variation AS (
    SELECT
        track_genre,
        count(*) AS track_count,
        sum((band_mean - genre_mean) ^ 2) AS between_bands,
        sum((popularity - band_mean) ^ 2) AS within_bands,
        count(DISTINCT band) - 1 AS band_df,
        count(*) - count(DISTINCT band) AS error_df
    FROM compared
    GROUP BY track_genre
), podium AS (
    SELECT track_genre, list({'band': band, 'mean': mean, 'n': n} ORDER BY mean DESC, band) AS place
    FROM (SELECT track_genre, band, avg(popularity) AS mean, count(*) AS n FROM used GROUP BY ALL)
    GROUP BY track_genre
), tested AS (
    SELECT
        track_genre,
        track_count,
        ['low', 'mid', 'high'][place[1].band] AS best_tempo_range,
        between_bands * error_df / nullif(within_bands * band_df, 0) AS f_statistic,
        between_bands / nullif(between_bands + within_bands, 0) AS explained_share,
        band_df,
        error_df,
        ['low', 'mid', 'high'][place[2].band] AS runner_up_range,
        place[1].mean - place[2].mean AS lead,
        sqrt(within_bands / nullif(error_df, 0) * (1 / place[1].n + 1 / place[2].n))
            AS lead_standard_error
    FROM variation JOIN podium USING (track_genre)
), tails AS (
    SELECT
        *,
        [
            1 - error_df % 2 * 2 * angle / pi() - sin(angle) / sqrt(pi()) * coalesce(list_sum([
                exp(lgamma((m + 1) / 2) - lgamma(m / 2 + 1)) * cos(angle) ^ m
                FOR m IN range(error_df % 2, error_df - 1, 2)
            ]), 0)
            FOR angle IN [
                atan(sqrt(f_statistic / error_df)),
                atan(lead / nullif(lead_standard_error, 0) / sqrt(error_df))
            ]
        ] AS t_tail
    FROM tested
)
SELECT
    * EXCLUDE (t_tail),
    if(band_df = 2, (1 + 2 * f_statistic / error_df) ^ (-error_df / 2), t_tail[1]) AS p_value,
    t_tail[2] AS lead_p_value,
    coalesce(p_value < 0.05 AND lead_p_value < 0.05, false) AS is_significant
FROM tails
