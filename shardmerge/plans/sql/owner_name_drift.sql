-- Guilds whose stored owner name differs from the owning player's current name.
SELECT t.shard_id, t.id, t.owner_id, t.owner_name, p.name AS player_name
FROM tong t JOIN (SELECT DISTINCT shard_id, id, name FROM player) p ON p.shard_id = t.shard_id AND p.id = t.owner_id
WHERE t.owner_name IS NOT NULL AND (p.name IS NULL OR t.owner_name <> p.name)
