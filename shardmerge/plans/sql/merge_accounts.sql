-- Both account tables, each row tagged with its source server.
WITH sides AS (
  SELECT primary_server, secondary_server, primary_server AS sid, 0 AS pos FROM merge_plan
  UNION ALL
  SELECT primary_server, secondary_server, CAST(secondary_server AS INTEGER), 1 FROM merge_plan
)
SELECT s.primary_server, s.secondary_server, t.username, t.shard_id AS server_id, t.channel, t.created_at
FROM account t JOIN sides s ON t.shard_id = s.sid
