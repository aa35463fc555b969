-- Genre labels that the genre table lacks, with the one known genre closest to each.
WITH known AS (
    SELECT track_genre AS genre, lower(regexp_replace(genre, '[^\pL\pN]', '', 'g')) AS genre_letters
    FROM genres
), labels AS (
    SELECT
        track_genre,
        lower(regexp_replace(track_genre, '[^\pL\pN]', '', 'g')) AS letters,
        count(*) AS listing_count
    FROM tracks
    WHERE track_genre IS NOT NULL AND track_genre NOT IN (SELECT genre FROM known)
    GROUP BY track_genre
), closest AS (
    SELECT track_genre, genre, levenshtein(letters, genre_letters) AS edits
    FROM labels JOIN known ON letters <> ''
        AND levenshtein(letters, genre_letters) <= if(length(letters) >= 5, 1, 0)
    QUALIFY count(*) OVER (PARTITION BY track_genre ORDER BY edits) = 1
)
SELECT track_genre, listing_count, genre AS suggested_genre
FROM labels LEFT JOIN closest USING (track_genre)
