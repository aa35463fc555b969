-- The frequency table of the explicit flag.
SELECT
    'explicit' AS column_name,
    (row_number() OVER (ORDER BY count(*) DESC, explicit NULLS LAST))::INT AS value_rank,
    explicit AS value,
    count(*) AS frequency,
    (sum(count(*) - count(explicit)) OVER ())::BIGINT AS null_count
FROM tracks
GROUP BY explicit
