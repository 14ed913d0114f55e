-- Plan rows with a problem: same server, unknown server, cycle or secondary merged twice.
WITH RECURSIVE walk(start, cur, hops) AS (
  SELECT secondary_server, CAST(primary_server AS BIGINT), 1 FROM merge_plan
  UNION ALL
  SELECT w.start, CAST(p.primary_server AS BIGINT), w.hops + 1
  FROM walk w JOIN merge_plan p ON p.secondary_server = w.cur
  WHERE w.hops < 64 AND w.cur <> w.start
),
cyc AS (SELECT DISTINCT start FROM walk WHERE cur = start),
known AS (SELECT DISTINCT shard_id FROM player),
checked AS (
  SELECT p.secondary_server, p.primary_server,
         CASE WHEN p.secondary_server = p.primary_server THEN 'same_server'
              WHEN p.secondary_server NOT IN (SELECT shard_id FROM known)
                OR p.primary_server NOT IN (SELECT shard_id FROM known) THEN 'unknown_server'
              WHEN p.secondary_server IN (SELECT start FROM cyc) THEN 'cycle'
              WHEN (SELECT count(*) FROM merge_plan q WHERE q.secondary_server = p.secondary_server) > 1
                THEN 'duplicate_secondary' END AS problem
  FROM merge_plan p
)
SELECT * FROM checked WHERE problem IS NOT NULL
