-- Each artist's shared against their solo listings.
WITH credited AS (
    FROM (SELECT *, unnest(list_distinct(string_split(artists, ';'))) AS artist FROM tracks)
    WHERE artist <> ''
)
SELECT
    artist,
    count(*) FILTER (artists <> artist) AS collab_count,
    count(*) FILTER (artists = artist) AS solo_count,
    avg(popularity) FILTER (artists <> artist) AS avg_collab_popularity,
    avg(popularity) FILTER (artists = artist) AS avg_solo_popularity,
    avg_collab_popularity - avg_solo_popularity AS popularity_lift
FROM credited
GROUP BY artist
HAVING collab_count > 0
