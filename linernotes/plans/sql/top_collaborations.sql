-- The ten most frequent line-ups against their weakest member.
WITH solo AS (
    SELECT artists AS artist, avg(popularity) AS solo_mean
    FROM tracks
    WHERE NOT contains(artists, ';') AND popularity IS NOT NULL
    GROUP BY artists
), lineups AS (
    SELECT
        array_to_string(list_sort(string_split(artists, ';')), ';') AS lineup_key,
        count(*) AS listings,
        avg(popularity) AS mean
    FROM tracks
    WHERE contains(artists, ';')
    GROUP BY lineup_key
), members AS (
    SELECT DISTINCT *, unnest(string_split(lineup_key, ';')) AS artist FROM lineups
)
SELECT
    lineup_key AS artists,
    artist AS least_popular_artist,
    listings AS count,
    mean AS avg_collab_popularity,
    solo_mean AS avg_solo_popularity,
    mean - solo_mean AS popularity_diff
FROM members JOIN solo USING (artist)
QUALIFY row_number() OVER (PARTITION BY lineup_key ORDER BY solo_mean, artist) = 1
ORDER BY listings DESC, lineup_key
LIMIT 10
