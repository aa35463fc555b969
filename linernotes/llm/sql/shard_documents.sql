-- Sixteen shards in order of id. A document goes where the middle of its bytes falls.
WITH sizes AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents
), cut AS (
    SELECT doc_id, size,
           (2 * sum(size) OVER (ORDER BY doc_id) - size) * 16 // (2 * sum(size) OVER ()) AS shard
    FROM sizes
)
SELECT doc_id, size, shard::INTEGER AS shard,
       row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM cut
