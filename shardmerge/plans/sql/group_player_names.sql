-- Player names under the many-server rule: shard k > 0 rows with server_id = shard and a
-- name occurring more than once among shards 0..k get name || '_' || shard.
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
  SELECT coalesce(m.root_server, t.shard_id) AS root_server, coalesce(m.pos, 0) AS pos, t.*
  FROM player t LEFT JOIN members m ON t.shard_id = m.sid
),
cnt AS (SELECT root_server, name, pos, count(*) AS n FROM r WHERE name IS NOT NULL GROUP BY ALL),
cum AS (
  SELECT root_server, name, pos,
         sum(n) OVER (PARTITION BY root_server, name ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto
  FROM cnt
)
SELECT r.root_server, r.shard_id, r.id,
       CASE WHEN r.pos > 0 AND r.server_id = r.shard_id AND c.upto >= 2
            THEN r.name || '_' || CAST(r.shard_id AS VARCHAR) ELSE r.name END AS name,
       r.server_id
FROM r LEFT JOIN cum c ON c.root_server = r.root_server AND c.name = r.name AND c.pos = r.pos
