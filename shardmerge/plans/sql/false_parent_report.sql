-- References that equal a parent key of the pair's other server; B's relation ids count as raised.
WITH p AS (
  SELECT primary_server, secondary_server, shard_id, other FROM merge_plan,
  LATERAL (VALUES (primary_server, CAST(secondary_server AS INTEGER)), (CAST(secondary_server AS INTEGER), primary_server)) AS s(shard_id, other)
),
c AS (
  SELECT shard_id, 'letters_player.player_id' AS reference, 'player' AS parent, player_id AS v FROM letters_player
  UNION ALL SELECT shard_id, 'letters_player.letter_id', 'letters', CAST(letter_id AS VARCHAR) FROM letters_player
  UNION ALL SELECT shard_id, 'player_fashion.player_id', 'player', player_id FROM player_fashion
  UNION ALL SELECT shard_id, 'master_daily_target.rid', 'relation', CAST(rid AS VARCHAR) FROM master_daily_target
  UNION ALL SELECT shard_id, 'master_relation.master_id', 'player', master_id FROM master_relation
  UNION ALL SELECT shard_id, 'master_relation.apprentice_id', 'player', apprentice_id FROM master_relation
  UNION ALL SELECT shard_id, 'tong.owner_id', 'player', owner_id FROM tong
  UNION ALL SELECT shard_id, 'wealth.player_id', 'player', player_id FROM wealth
),
k AS (
  SELECT DISTINCT shard_id, 'player' AS parent, id AS v FROM player
  UNION ALL SELECT DISTINCT shard_id, 'letters', CAST(id AS VARCHAR) FROM letters
  UNION ALL SELECT DISTINCT shard_id, 'relation', CAST(id AS VARCHAR) FROM master_relation
),
moved AS (
  SELECT p.*, c.reference, c.parent,
         CASE WHEN parent = 'relation' AND shard_id = secondary_server THEN CAST(CAST(v AS BIGINT) + 20000000 AS VARCHAR) ELSE v END AS v
  FROM p JOIN c USING (shard_id)
),
keys AS (
  SELECT p.primary_server, p.secondary_server, p.shard_id, k.parent,
         CASE WHEN parent = 'relation' AND shard_id = secondary_server THEN CAST(CAST(v AS BIGINT) + 20000000 AS VARCHAR) ELSE v END AS v
  FROM p JOIN k USING (shard_id)
)
SELECT m.primary_server, m.secondary_server, m.reference, m.shard_id, m.v AS key_value, count(*) AS row_count, bool_or(own.v IS NOT NULL) AS has_own_parent
FROM moved m
JOIN keys o ON o.primary_server = m.primary_server AND o.secondary_server = m.secondary_server AND o.shard_id = m.other AND o.parent = m.parent AND o.v = m.v
LEFT JOIN keys own ON own.primary_server = m.primary_server AND own.secondary_server = m.secondary_server AND own.shard_id = m.shard_id AND own.parent = m.parent AND own.v = m.v
GROUP BY ALL
