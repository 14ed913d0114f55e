-- Mentor targets of both servers, B's references moved up by 20,000,000.
WITH sides AS (
  SELECT primary_server, secondary_server, primary_server AS sid, 0 AS pos FROM merge_plan
  UNION ALL
  SELECT primary_server, secondary_server, CAST(secondary_server AS INTEGER), 1 FROM merge_plan
)
SELECT s.primary_server, s.secondary_server, t.shard_id, t.rid + s.pos * 20000000 AS rid,
       t.target, t.progress, t.updated_at
FROM master_daily_target t JOIN sides s ON t.shard_id = s.sid
