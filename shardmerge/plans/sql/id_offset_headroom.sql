-- Whether each shard's relation ids stay below the 20,000,000 merge offset.
SELECT shard_id, max(id) AS max_id, count(*) FILTER (WHERE id >= 20000000) AS ids_at_or_above_offset,
       count(*) FILTER (WHERE id >= 20000000) = 0 AS fits
FROM master_relation GROUP BY shard_id
