WITH sized AS (SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size FROM documents),
summed AS (
    SELECT *, (sum(size) OVER (ORDER BY doc_id) - size)::BIGINT AS byte_offset,
        ((2 * byte_offset + size) * 16 // (2 * sum(size) OVER ()))::INTEGER AS shard
    FROM sized
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot, byte_offset FROM summed
