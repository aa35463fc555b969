-- The share of consistent credits by their number of genres.
WITH credits AS (
    SELECT
        count(DISTINCT track_genre)::INT AS num_genres,
        count(*) AS songs,
        stddev_samp(popularity) AS deviation,
        count(*) * sum(popularity::HUGEINT * popularity) - sum(popularity) * sum(popularity)
            < 4 * count(*) * (count(*) - 1) AS is_consistent
    FROM tracks
    WHERE artists IS NOT NULL AND popularity > 0
    GROUP BY artists
    HAVING count(*) >= 3
)
SELECT
    num_genres,
    count(*) AS credit_count,
    count(*) FILTER (is_consistent) AS consistent_count,
    consistent_count / credit_count AS consistent_share,
    avg(deviation) AS avg_stddev,
    avg(songs) AS avg_song_count
FROM credits
GROUP BY num_genres
