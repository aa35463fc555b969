-- Each numeric column of the feed against the catalogue.
WITH sides AS (
    SELECT *, true AS is_base FROM tracks
    UNION ALL BY NAME
    SELECT DISTINCT *, false AS is_base FROM track_updates WHERE NOT removed
), melted AS (
    FROM (
        SELECT is_base, COLUMNS([
            'popularity', 'duration_ms', 'danceability', 'energy', 'key', 'loudness', 'mode',
            'speechiness', 'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo',
            'time_signature'
        ])::DOUBLE
        FROM sides
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_base))))
), split AS (
    SELECT
        *,
        if(isfinite(value) AND is_base, value, NULL) AS base,
        if(isfinite(value) AND NOT is_base, value, NULL) AS feed
    FROM melted
), gaps AS (
    SELECT
        *,
        count(base) OVER so_far / nullif(count(base) OVER whole, 0)
            - count(feed) OVER so_far / nullif(count(feed) OVER whole, 0) AS gap
    FROM split
    WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY value)
)
SELECT
    column_name,
    count(base) AS base_count,
    count(feed) AS feed_count,
    avg(base) AS base_mean,
    avg(feed) AS feed_mean,
    max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY column_name
