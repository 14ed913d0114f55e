-- Relation ids that still clash after shard k of a group moves by k * 20,000,000.
WITH RECURSIVE walk(server, cur, hops) AS (
  SELECT s, s, 0 FROM (SELECT CAST(secondary_server AS INTEGER) AS s FROM merge_plan UNION SELECT primary_server FROM merge_plan)
  UNION ALL
  SELECT w.server, p.primary_server, w.hops + 1
  FROM walk w JOIN merge_plan p ON CAST(p.secondary_server AS INTEGER) = w.cur WHERE w.hops < 64
),
targets AS (SELECT server, arg_max(cur, hops) AS root_server, CAST(max(hops) AS INTEGER) AS hops FROM walk GROUP BY server),
members AS (
  SELECT root_server, server AS sid,
         row_number() OVER (PARTITION BY root_server ORDER BY server <> root_server, server) - 1 AS pos
  FROM targets
),
r AS (
  SELECT coalesce(m.root_server, t.shard_id) AS root_server, t.shard_id, t.id + coalesce(m.pos, 0) * 20000000 AS id
  FROM master_relation t LEFT JOIN members m ON t.shard_id = m.sid
)
SELECT root_server, id, count(*) AS row_count, CAST(min(shard_id) AS INTEGER) AS least_shard,
       CAST(max(shard_id) AS INTEGER) AS greatest_shard
FROM r GROUP BY ALL HAVING count(*) >= 2
