-- Both fashion tables appended unchanged.
WITH sides AS (
  SELECT primary_server, secondary_server, primary_server AS sid, 0 AS pos FROM merge_plan
  UNION ALL
  SELECT primary_server, secondary_server, CAST(secondary_server AS INTEGER), 1 FROM merge_plan
)
SELECT s.primary_server, s.secondary_server, t.shard_id, t.player_id, t.fashion_id, t.obtained_at, t.expire_at
FROM player_fashion t JOIN sides s ON t.shard_id = s.sid
