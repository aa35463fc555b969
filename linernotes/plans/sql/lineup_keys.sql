-- Each credit with its order-free key.
SELECT
    artists,
    array_to_string(list_sort(string_split(artists, ';')), ';') AS lineup_key,
    len(string_split(artists, ';'))::INT AS member_count,
    count(*) AS listing_count,
    count(*) OVER (PARTITION BY list_sort(string_split(artists, ';'))) AS order_count
FROM tracks
WHERE artists IS NOT NULL
GROUP BY artists
