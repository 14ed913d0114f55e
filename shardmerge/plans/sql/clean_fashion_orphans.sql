-- Fashion rows whose player exists in the same shard, or whose player id is NULL.
SELECT t.* FROM player_fashion t
WHERE t.player_id IS NULL
   OR EXISTS (SELECT 1 FROM player p WHERE p.shard_id = t.shard_id AND p.id = t.player_id)
