-- Each artist's explicit and other listings.
WITH credited AS (
    FROM (SELECT *, unnest(list_distinct(string_split(artists, ';'))) AS artist FROM tracks)
    WHERE artist <> ''
)
SELECT
    artist,
    nullif(count(*) FILTER (NOT explicit), 0) AS non_explicit_count,
    avg(popularity) FILTER (NOT explicit) AS non_explicit_avg,
    nullif(count(*) FILTER (explicit), 0) AS explicit_count,
    avg(popularity) FILTER (explicit) AS explicit_avg,
    explicit_avg - non_explicit_avg AS popularity_diff
FROM credited
GROUP BY artist
