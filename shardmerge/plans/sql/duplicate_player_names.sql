-- Names held by two or more player rows of A and B together.
WITH sides AS (
  SELECT primary_server, secondary_server, primary_server AS sid FROM merge_plan
  UNION ALL
  SELECT primary_server, secondary_server, CAST(secondary_server AS INTEGER) FROM merge_plan
)
SELECT s.primary_server, s.secondary_server, t.name, count(*) AS count
FROM player t JOIN sides s ON t.shard_id = s.sid
WHERE t.name IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
