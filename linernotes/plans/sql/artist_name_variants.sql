-- Spellings that differ only in case, outer spaces or Unicode form.
WITH credited AS (
    FROM (SELECT *, unnest(list_distinct(string_split(artists, ';'))) AS artist FROM tracks)
    WHERE artist <> ''
), spellings AS (
    SELECT
        artist AS spelling,
        trim(lower(nfc_normalize(artist)), ' ') AS name_key,
        count(*) AS listing_count
    FROM credited
    GROUP BY artist
)
SELECT
    *,
    count(*) OVER same_name AS spelling_count,
    first(spelling) OVER (same_name ORDER BY listing_count DESC, spelling) AS preferred_spelling
FROM spellings
WHERE name_key <> ''
WINDOW same_name AS (PARTITION BY name_key)
QUALIFY spelling_count > 1
