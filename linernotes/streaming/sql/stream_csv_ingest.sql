-- What each delivered file brings.
WITH records AS (
    SELECT *, list_transform(
        regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
    ) AS cells
    FROM export_records
    WHERE record_no <> 0 AND raw_text <> ''
), landed AS (
    SELECT
        file_name,
        if(regexp_full_match(cells[6], '[+-]?[0-9]+'), try_cast(cells[6] AS INT), NULL)
            AS popularity,
        lower(cells[8]) = 'true' AS explicit
    FROM records
)
SELECT
    file_name,
    count(*) AS row_count,
    count(popularity) AS rated_count,
    avg(popularity) AS avg_popularity,
    count(*) FILTER (explicit) AS explicit_count
FROM landed
GROUP BY file_name
