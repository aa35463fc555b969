-- The five commonest values of each text column.
WITH melted AS (
    FROM (
        SELECT COLUMNS([
            'track_id', 'artists', 'album_name', 'track_name', 'track_genre'
        ])::VARCHAR
        FROM tracks
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    (row_number() OVER (whole ORDER BY count(*) DESC, value NULLS LAST))::INT AS value_rank,
    value,
    count(*) AS frequency,
    (sum(count(*) - count(value)) OVER whole)::BIGINT AS null_count,
    count(*) OVER whole AS distinct_count
FROM melted
GROUP BY column_name, value
WINDOW whole AS (PARTITION BY column_name)
QUALIFY value_rank <= 5
