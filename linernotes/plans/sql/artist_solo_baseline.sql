-- Each artist's solo listings.
SELECT
    artists AS artist,
    count(*) AS solo_count,
    count(popularity) AS rated_count,
    avg(popularity) AS avg_solo_popularity
FROM tracks
WHERE NOT contains(artists, ';')
GROUP BY artists
