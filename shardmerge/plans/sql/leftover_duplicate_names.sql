-- Names still shared by several rows of the merged player table.
WITH sides AS (
  SELECT primary_server, secondary_server, primary_server AS sid, 0 AS pos FROM merge_plan
  UNION ALL
  SELECT primary_server, secondary_server, CAST(secondary_server AS INTEGER), 1 FROM merge_plan
),
r AS (SELECT s.primary_server, s.secondary_server, s.pos, t.* FROM player t JOIN sides s ON t.shard_id = s.sid),
dups AS (SELECT primary_server, secondary_server, name FROM r WHERE name IS NOT NULL GROUP BY ALL HAVING count(*) >= 2),
merged AS (
  SELECT r.primary_server, r.secondary_server,
         CASE WHEN d.name IS NOT NULL AND r.pos = 1 AND r.server_id = r.secondary_server
              THEN r.name || '_' || CAST(r.secondary_server AS VARCHAR) ELSE r.name END AS name
  FROM r LEFT JOIN dups d
    ON d.primary_server = r.primary_server AND d.secondary_server = r.secondary_server AND d.name = r.name
)
SELECT primary_server, secondary_server, name, count(*) AS count
FROM merged WHERE name IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
