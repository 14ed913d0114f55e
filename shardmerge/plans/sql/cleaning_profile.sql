-- Rows per shard, table and reason that the merge's cleaning rules remove.
SELECT shard_id, 'letters_player' AS table_name, 'blank_key' AS reason, count(*) AS row_count
FROM letters_player WHERE player_id = '' GROUP BY ALL
UNION ALL
SELECT shard_id, 'title_fight', 'bot_id', count(*) FROM title_fight WHERE starts_with(player_id, 'r') GROUP BY ALL
UNION ALL
SELECT shard_id, 'player_fashion', 'orphan', count(*) FROM player_fashion f
WHERE player_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM player p WHERE p.shard_id = f.shard_id AND p.id = f.player_id)
GROUP BY ALL
