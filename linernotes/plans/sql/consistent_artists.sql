-- Credits whose popularity deviates by less than 2.
SELECT
    artists,
    avg(popularity) AS avg_popularity,
    stddev_samp(popularity) AS stddev_popularity,
    count(*) AS song_count,
    list_sort(list_distinct(list(track_genre))) AS genres,
    count(DISTINCT track_genre)::INT AS num_genres
FROM tracks
WHERE artists IS NOT NULL AND popularity > 0
GROUP BY artists
HAVING count(*) >= 3
    AND count(*) * sum(popularity::HUGEINT * popularity) - sum(popularity) * sum(popularity)
        < 4 * count(*) * (count(*) - 1)
