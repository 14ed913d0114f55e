-- Per shard and reference: rows with a value, and rows finding no parent in the same shard.
WITH refs AS (
  SELECT shard_id, 'letters_player.player_id' AS reference, player_id AS v,
         EXISTS (SELECT 1 FROM player p WHERE p.shard_id = c.shard_id AND p.id = c.player_id) AS hit
  FROM letters_player c WHERE player_id IS NOT NULL
  UNION ALL
  SELECT shard_id, 'letters_player.letter_id', CAST(letter_id AS VARCHAR),
         EXISTS (SELECT 1 FROM letters p WHERE p.shard_id = c.shard_id AND p.id = c.letter_id)
  FROM letters_player c WHERE letter_id IS NOT NULL
  UNION ALL
  SELECT shard_id, 'player_fashion.player_id', player_id,
         EXISTS (SELECT 1 FROM player p WHERE p.shard_id = c.shard_id AND p.id = c.player_id)
  FROM player_fashion c WHERE player_id IS NOT NULL
  UNION ALL
  SELECT shard_id, 'master_daily_target.rid', CAST(rid AS VARCHAR),
         EXISTS (SELECT 1 FROM master_relation p WHERE p.shard_id = c.shard_id AND p.id = c.rid)
  FROM master_daily_target c WHERE rid IS NOT NULL
  UNION ALL
  SELECT shard_id, 'master_relation.master_id', master_id,
         EXISTS (SELECT 1 FROM player p WHERE p.shard_id = c.shard_id AND p.id = c.master_id)
  FROM master_relation c WHERE master_id IS NOT NULL
  UNION ALL
  SELECT shard_id, 'master_relation.apprentice_id', apprentice_id,
         EXISTS (SELECT 1 FROM player p WHERE p.shard_id = c.shard_id AND p.id = c.apprentice_id)
  FROM master_relation c WHERE apprentice_id IS NOT NULL
  UNION ALL
  SELECT shard_id, 'tong.owner_id', owner_id,
         EXISTS (SELECT 1 FROM player p WHERE p.shard_id = c.shard_id AND p.id = c.owner_id)
  FROM tong c WHERE owner_id IS NOT NULL
  UNION ALL
  SELECT shard_id, 'wealth.player_id', player_id,
         EXISTS (SELECT 1 FROM player p WHERE p.shard_id = c.shard_id AND p.id = c.player_id)
  FROM wealth c WHERE player_id IS NOT NULL
)
SELECT shard_id, reference, count(*) AS child_rows, count(*) FILTER (WHERE NOT hit) AS orphan_rows
FROM refs GROUP BY ALL
