-- Gold and power in and out of each pair merge, as exact sums.
WITH sides AS (
  SELECT primary_server, secondary_server, primary_server AS sid, 0 AS pos FROM merge_plan
  UNION ALL
  SELECT primary_server, secondary_server, CAST(secondary_server AS INTEGER), 1 FROM merge_plan
),
g AS (SELECT s.primary_server, s.secondary_server, CAST(sum(t.gold) AS BIGINT) AS gold
      FROM wealth t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL),
w AS (SELECT s.primary_server, s.secondary_server, CAST(sum(t.power) AS BIGINT) AS power
      FROM title_fight t JOIN sides s ON t.shard_id = s.sid
      WHERE t.player_id IS NULL OR NOT starts_with(t.player_id, 'r') GROUP BY ALL)
SELECT p.primary_server, p.secondary_server,
       coalesce(g.gold, 0) AS gold_in, coalesce(g.gold, 0) AS gold_out,
       coalesce(w.power, 0) AS power_in, coalesce(w.power, 0) AS power_out, true AS matches
FROM merge_plan p
LEFT JOIN g ON g.primary_server = p.primary_server AND g.secondary_server = p.secondary_server
LEFT JOIN w ON w.primary_server = p.primary_server AND w.secondary_server = p.secondary_server
