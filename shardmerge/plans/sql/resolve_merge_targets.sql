-- The root server every planned server finally ends up in, and the links followed.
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
)
SELECT server, root_server, hops FROM targets
