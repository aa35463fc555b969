-- The malformed records of the delivery, with reasons.
WITH records AS (
    SELECT *, list_transform(
        regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
    ) AS cells
    FROM export_records
    WHERE record_no <> 0 AND raw_text <> ''
), layout(position, column_name, kind) AS (
    VALUES
        (1, 'number', 'bigint'), (2, 'track_id', 'string'), (3, 'artists', 'string'),
        (4, 'album_name', 'string'), (5, 'track_name', 'string'), (6, 'popularity', 'int'),
        (7, 'duration_ms', 'int'), (8, 'explicit', 'boolean'), (9, 'danceability', 'float'),
        (10, 'energy', 'float'), (11, 'key', 'int'), (12, 'loudness', 'float'), (13, 'mode', 'int'),
        (14, 'speechiness', 'float'), (15, 'acousticness', 'float'),
        (16, 'instrumentalness', 'float'), (17, 'liveness', 'float'), (18, 'valence', 'float'),
        (19, 'tempo', 'float'), (20, 'time_signature', 'int'), (21, 'track_genre', 'string')
), judged AS (
    SELECT *, cells[position] AS cell, CASE kind
        WHEN 'string' THEN true
        WHEN 'boolean' THEN lower(cell) IN ('true', 'false')
        WHEN 'float'
            THEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN')
        WHEN 'int' THEN regexp_full_match(cell, '[+-]?[0-9]+')
            AND try_cast(cell AS INT) IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match(cell, '[+-]?[0-9]+')
            AND try_cast(cell AS BIGINT) IS NOT NULL
    END AS fits
    FROM records, layout
)
SELECT
    record_id, file_name, record_no, raw_text,
    len(cells)::INT AS cell_count,
    CASE sign(len(cells) - 21)
        WHEN -1 THEN 'too_few_cells' WHEN 1 THEN 'too_many_cells' ELSE 'bad_value'
    END AS reason,
    arg_min(column_name, position) FILTER (cell <> '' AND NOT fits) AS first_bad_column
FROM judged
GROUP BY record_id, file_name, record_no, raw_text, cells
HAVING len(cells) <> 21 OR first_bad_column IS NOT NULL
