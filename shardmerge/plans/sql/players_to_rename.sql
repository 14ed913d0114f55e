-- Players whose name the pair merge suffixes.
WITH sides AS (
  SELECT primary_server, secondary_server, primary_server AS sid, 0 AS pos FROM merge_plan
  UNION ALL
  SELECT primary_server, secondary_server, CAST(secondary_server AS INTEGER), 1 FROM merge_plan
),
r AS (SELECT s.primary_server, s.secondary_server, s.pos, t.* FROM player t JOIN sides s ON t.shard_id = s.sid),
dups AS (SELECT primary_server, secondary_server, name FROM r WHERE name IS NOT NULL GROUP BY ALL HAVING count(*) >= 2)
SELECT r.primary_server, r.secondary_server, r.id, r.name,
       r.name || '_' || CAST(r.secondary_server AS VARCHAR) AS new_name
FROM r JOIN dups d
  ON d.primary_server = r.primary_server AND d.secondary_server = r.secondary_server AND d.name = r.name
WHERE r.pos = 1 AND r.server_id = r.secondary_server
