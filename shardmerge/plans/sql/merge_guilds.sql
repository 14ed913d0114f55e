-- Merged guilds: names present on both sides get the own shard as suffix,
-- B's owner names already used by an owner in A get B as suffix.
WITH sides AS (
  SELECT primary_server, secondary_server, primary_server AS sid, 0 AS pos FROM merge_plan
  UNION ALL
  SELECT primary_server, secondary_server, CAST(secondary_server AS INTEGER), 1 FROM merge_plan
),
r AS (SELECT s.primary_server, s.secondary_server, s.pos, t.* FROM tong t JOIN sides s ON t.shard_id = s.sid),
coll AS (SELECT primary_server, secondary_server, name FROM r WHERE name IS NOT NULL GROUP BY ALL HAVING min(pos) < max(pos)),
aown AS (SELECT DISTINCT primary_server, secondary_server, owner_name FROM r WHERE pos = 0 AND owner_name IS NOT NULL)
SELECT r.primary_server, r.secondary_server, r.shard_id, r.id,
       CASE WHEN c.name IS NOT NULL THEN r.name || '_' || CAST(r.shard_id AS VARCHAR) ELSE r.name END AS name,
       r.owner_id,
       CASE WHEN r.pos = 1 AND o.owner_name IS NOT NULL
            THEN r.owner_name || '_' || CAST(r.shard_id AS VARCHAR) ELSE r.owner_name END AS owner_name,
       r.members, r.created_at
FROM r
LEFT JOIN coll c ON c.primary_server = r.primary_server AND c.secondary_server = r.secondary_server AND c.name = r.name
LEFT JOIN aown o ON o.primary_server = r.primary_server AND o.secondary_server = r.secondary_server AND o.owner_name = r.owner_name
