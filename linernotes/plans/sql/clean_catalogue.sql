-- Listings without repeats, misspelt names and impossible values, and what was repaired in each.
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
), members AS (
    SELECT number, unnest(pieces) AS spelling, generate_subscripts(pieces, 1) AS place
    FROM (SELECT number, string_split(artists, ';') AS pieces FROM tracks)
), forms AS (
    SELECT
        spelling,
        trim(nfc_normalize(spelling), ' ') AS tidy,
        sum(count(DISTINCT number)) OVER (PARTITION BY tidy) AS listed,
        sum(if(spelling = tidy, count(DISTINCT number), 0)) OVER (PARTITION BY tidy) AS faultless
    FROM members
    WHERE trim(spelling, ' ') <> ''
    GROUP BY spelling
), spellings AS (
    SELECT
        spelling,
        first(tidy) OVER (
            PARTITION BY lower(tidy) ORDER BY listed DESC, faultless DESC, tidy
        ) AS artist
    FROM forms
), credits AS (
    SELECT number, string_agg(artist, ';' ORDER BY place) AS credit
    FROM (
        SELECT number, artist, min(place) AS place
        FROM members JOIN spellings USING (spelling)
        GROUP BY ALL
    )
    GROUP BY number
), melted AS (
    FROM (
        SELECT number, COLUMNS([
            'popularity', 'duration_ms', 'danceability', 'energy', 'key', 'loudness', 'mode',
            'speechiness', 'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo',
            'time_signature'
        ])::DOUBLE
        FROM tracks
    ) UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (number))))
), impossible AS (
    SELECT number, list(column_name) AS bad
    FROM melted LEFT JOIN column_rules USING (column_name)
    WHERE isnan(value) OR (value < min_value AND NOT isnan(min_value)) OR value > max_value
    GROUP BY number
), repaired AS (
    SELECT
        tracks.* REPLACE (
            credit AS artists,
            nullif(album_name, '') AS album_name,
            nullif(track_name, '') AS track_name,
            if('popularity' IN bad, NULL, popularity) AS popularity,
            if('duration_ms' IN bad, NULL, duration_ms) AS duration_ms,
            if('danceability' IN bad, NULL, danceability) AS danceability,
            if('energy' IN bad, NULL, energy) AS energy,
            if('key' IN bad, NULL, key) AS key,
            if('loudness' IN bad, NULL, loudness) AS loudness,
            if('mode' IN bad, NULL, mode) AS mode,
            if('speechiness' IN bad, NULL, speechiness) AS speechiness,
            if('acousticness' IN bad, NULL, acousticness) AS acousticness,
            if('instrumentalness' IN bad, NULL, instrumentalness) AS instrumentalness,
            if('liveness' IN bad, NULL, liveness) AS liveness,
            if('valence' IN bad, NULL, valence) AS valence,
            if('tempo' IN bad, NULL, tempo) AS tempo,
            if('time_signature' IN bad, NULL, time_signature) AS time_signature,
            coalesce(genre, track_genre) AS track_genre
        ),
        list_sort(list_distinct(list_concat(bad, [
            if(credit IS DISTINCT FROM artists, 'artists', NULL),
            if(album_name = '', 'album_name', NULL),
            if(track_name = '', 'track_name', NULL),
            if(genre IS NOT NULL, 'track_genre', NULL)
        ]))) AS repaired_columns
    FROM tracks
    LEFT JOIN closest USING (track_genre)
    LEFT JOIN credits USING (number)
    LEFT JOIN impossible USING (number)
)
SELECT
    min(number) AS number,
    * EXCLUDE (number, repaired_columns),
    count(*) AS copy_count,
    list_sort(list_distinct(flatten(list(repaired_columns)))) AS repaired_columns
FROM repaired
GROUP BY ALL
