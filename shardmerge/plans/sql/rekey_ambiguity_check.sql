-- Re-keyed gold-log ids (shard || '0' || n, n = 1..rows of the shard) produced by two or more shards.
WITH c AS (SELECT shard_id, count(*) AS n FROM wealth GROUP BY shard_id),
ids AS (SELECT shard_id, CAST(shard_id AS VARCHAR) || '0' || CAST(g.k AS VARCHAR) AS id
        FROM c, LATERAL generate_series(1, c.n) AS g(k))
SELECT id, CAST(count(DISTINCT shard_id) AS INTEGER) AS shard_count,
       CAST(min(shard_id) AS INTEGER) AS least_shard, CAST(max(shard_id) AS INTEGER) AS greatest_shard
FROM ids GROUP BY id HAVING count(DISTINCT shard_id) >= 2
