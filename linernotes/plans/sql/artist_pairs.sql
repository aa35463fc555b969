-- The pairs of artists that share a listing.
WITH credited AS (
    FROM (SELECT *, unnest(list_distinct(string_split(artists, ';'))) AS artist FROM tracks)
    WHERE artist <> ''
)
SELECT
    a.artist AS artist_a,
    b.artist AS artist_b,
    count(*) AS listing_count,
    count(DISTINCT a.track_id) AS track_count,
    avg(a.popularity) AS avg_popularity
FROM credited AS a JOIN credited AS b ON a.number = b.number AND a.artist < b.artist
GROUP BY ALL
