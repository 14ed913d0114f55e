-- Guilds of either side whose original name exists on the other side.
WITH sides AS (
  SELECT primary_server, secondary_server, primary_server AS sid, 0 AS pos FROM merge_plan
  UNION ALL
  SELECT primary_server, secondary_server, CAST(secondary_server AS INTEGER), 1 FROM merge_plan
),
r AS (SELECT s.primary_server, s.secondary_server, s.pos, t.* FROM tong t JOIN sides s ON t.shard_id = s.sid),
coll AS (SELECT primary_server, secondary_server, name FROM r WHERE name IS NOT NULL GROUP BY ALL HAVING min(pos) < max(pos))
SELECT r.primary_server, r.secondary_server, r.shard_id, r.id, r.name, r.owner_id
FROM r JOIN coll c ON c.primary_server = r.primary_server AND c.secondary_server = r.secondary_server AND c.name = r.name
