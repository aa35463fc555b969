-- The data records of the delivery as typed listings.
WITH records AS (
    SELECT *, list_transform(
        regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
    ) AS cells
    FROM export_records
    WHERE record_no <> 0 AND raw_text <> ''
), readings AS (
    SELECT
        cells,
        list_transform(cells, lambda cell: if(
            regexp_full_match(cell, '[+-]?[0-9]+'), cell, NULL
        )) AS integers,
        list_transform(cells, lambda cell: if(
            regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN'),
            cell, NULL
        )) AS floats
    FROM records
)
SELECT
    try_cast(integers[1] AS BIGINT) AS number,
    nullif(cells[2], '') AS track_id,
    nullif(cells[3], '') AS artists,
    nullif(cells[4], '') AS album_name,
    nullif(cells[5], '') AS track_name,
    try_cast(integers[6] AS INT) AS popularity,
    try_cast(integers[7] AS INT) AS duration_ms,
    CASE lower(cells[8]) WHEN 'true' THEN true WHEN 'false' THEN false END AS explicit,
    try_cast(floats[9] AS FLOAT) AS danceability,
    try_cast(floats[10] AS FLOAT) AS energy,
    try_cast(integers[11] AS INT) AS key,
    try_cast(floats[12] AS FLOAT) AS loudness,
    try_cast(integers[13] AS INT) AS mode,
    try_cast(floats[14] AS FLOAT) AS speechiness,
    try_cast(floats[15] AS FLOAT) AS acousticness,
    try_cast(floats[16] AS FLOAT) AS instrumentalness,
    try_cast(floats[17] AS FLOAT) AS liveness,
    try_cast(floats[18] AS FLOAT) AS valence,
    try_cast(floats[19] AS FLOAT) AS tempo,
    try_cast(integers[20] AS INT) AS time_signature,
    nullif(cells[21], '') AS track_genre
FROM readings
