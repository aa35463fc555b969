-- A summary of each artist.
WITH credited AS (
    FROM (SELECT *, unnest(list_distinct(string_split(artists, ';'))) AS artist FROM tracks)
    WHERE artist <> ''
), counted AS (
    SELECT *, count(track_genre) OVER (PARTITION BY artist, track_genre) AS in_genre FROM credited
)
SELECT
    artist,
    count(*) AS listing_count,
    count(DISTINCT track_id) AS track_count,
    count(DISTINCT album_name) AS album_count,
    count(DISTINCT track_genre) AS genre_count,
    avg(popularity) AS avg_popularity,
    stddev_samp(popularity) AS stddev_popularity,
    first(track_genre ORDER BY in_genre DESC, track_genre) AS top_genre,
    first(track_id ORDER BY popularity DESC, track_id)
        FILTER (track_id IS NOT NULL AND popularity IS NOT NULL) AS top_track_id
FROM counted
GROUP BY artist
