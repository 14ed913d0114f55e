-- As merge_players, names compared after removing trailing spaces and case.
WITH sides AS (
  SELECT primary_server, secondary_server, primary_server AS sid, 0 AS pos FROM merge_plan
  UNION ALL
  SELECT primary_server, secondary_server, CAST(secondary_server AS INTEGER), 1 FROM merge_plan
),
r AS (
  SELECT s.primary_server, s.secondary_server, s.pos, t.*, lower(upper(rtrim(t.name, ' '))) AS k
  FROM player t JOIN sides s ON t.shard_id = s.sid
),
dups AS (
  SELECT primary_server, secondary_server, k FROM r
  WHERE k IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
)
SELECT r.primary_server, r.secondary_server, r.shard_id, r.id,
       CASE WHEN d.k IS NOT NULL AND r.pos = 1 AND r.server_id = r.secondary_server
            THEN r.name || '_' || CAST(r.secondary_server AS VARCHAR) ELSE r.name END AS name,
       r.server_id
FROM r LEFT JOIN dups d
  ON d.primary_server = r.primary_server AND d.secondary_server = r.secondary_server AND d.k = r.k
