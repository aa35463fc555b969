-- The columns on which a track's listings disagree.
WITH distinct_counts AS (
    UNPIVOT (
        SELECT track_id, count(DISTINCT COLUMNS(* EXCLUDE (number, track_id, track_genre)))
        FROM tracks
        GROUP BY track_id
    ) ON COLUMNS(* EXCLUDE (track_id)) INTO NAME column_name VALUE value_count
), filled_counts AS (
    UNPIVOT (
        SELECT track_id, count(*) AS listing_count, count(COLUMNS(* EXCLUDE (track_id)))
        FROM tracks
        GROUP BY track_id
    ) ON COLUMNS(* EXCLUDE (track_id, listing_count)) INTO NAME column_name VALUE filled
)
SELECT track_id, column_name, value_count, listing_count - filled AS null_count, listing_count
FROM distinct_counts JOIN filled_counts USING (track_id, column_name)
WHERE value_count > 1
