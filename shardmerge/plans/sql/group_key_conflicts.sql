-- Keys held by two or more rows when all of a group's shards are appended.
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
k AS (
  SELECT t.shard_id, 'player' AS table_name, t.id AS key_value FROM player t
  UNION ALL SELECT shard_id, 'tong', CAST(id AS VARCHAR) FROM tong
  UNION ALL SELECT shard_id, 'wealth', id FROM wealth
  UNION ALL SELECT shard_id, 'account', username FROM account
)
SELECT coalesce(m.root_server, k.shard_id) AS root_server, k.table_name, k.key_value, count(*) AS row_count,
       CAST(min(k.shard_id) AS INTEGER) AS least_shard, CAST(max(k.shard_id) AS INTEGER) AS greatest_shard
FROM k LEFT JOIN members m ON k.shard_id = m.sid
WHERE k.key_value IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
