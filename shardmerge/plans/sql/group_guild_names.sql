-- Guild names suffixed once when found in two or more shards of the group; owner names
-- suffixed when an earlier shard of the group already uses them.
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
  FROM tong t LEFT JOIN members m ON t.shard_id = m.sid
),
coll AS (SELECT root_server, name FROM r WHERE name IS NOT NULL GROUP BY ALL HAVING count(DISTINCT shard_id) >= 2),
firsts AS (SELECT root_server, owner_name, min(pos) AS first_pos FROM r WHERE owner_name IS NOT NULL GROUP BY ALL)
SELECT r.root_server, r.shard_id, r.id,
       CASE WHEN c.name IS NOT NULL THEN r.name || '_' || CAST(r.shard_id AS VARCHAR) ELSE r.name END AS name,
       r.owner_id,
       CASE WHEN f.first_pos < r.pos THEN r.owner_name || '_' || CAST(r.shard_id AS VARCHAR) ELSE r.owner_name END AS owner_name
FROM r
LEFT JOIN coll c ON c.root_server = r.root_server AND c.name = r.name
LEFT JOIN firsts f ON f.root_server = r.root_server AND f.owner_name = r.owner_name
