-- The members of each line-up with the lowest and highest solo mean.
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
    lineup_key,
    count(solo_mean) AS rated_members,
    first(solo.artist ORDER BY solo_mean NULLS LAST, solo.artist) AS weakest_member,
    min(solo_mean) AS weakest_solo_popularity,
    first(solo.artist ORDER BY solo_mean DESC NULLS LAST, solo.artist) AS strongest_member,
    max(solo_mean) AS strongest_solo_popularity
FROM members LEFT JOIN solo ON members.artist = solo.artist
GROUP BY lineup_key
