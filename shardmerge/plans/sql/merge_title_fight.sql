-- Both leaderboards without bot rows (player ids starting with lower-case r).
WITH sides AS (
  SELECT primary_server, secondary_server, primary_server AS sid, 0 AS pos FROM merge_plan
  UNION ALL
  SELECT primary_server, secondary_server, CAST(secondary_server AS INTEGER), 1 FROM merge_plan
)
SELECT s.primary_server, s.secondary_server, t.shard_id, t.player_id, t.power, t.title, t.updated_at
FROM title_fight t JOIN sides s ON t.shard_id = s.sid
WHERE t.player_id IS NULL OR NOT starts_with(t.player_id, 'r')
