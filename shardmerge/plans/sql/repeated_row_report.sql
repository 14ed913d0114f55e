-- Exact repeated rows per shard in the tables without a key.
WITH d AS (
  SELECT shard_id, 'letters_player' AS table_name, count(*) AS n FROM letters_player GROUP BY ALL
  UNION ALL SELECT shard_id, 'player_fashion', count(*) FROM player_fashion GROUP BY ALL
  UNION ALL SELECT shard_id, 'master_daily_target', count(*) FROM master_daily_target GROUP BY ALL
),
r AS (
  SELECT shard_id, 'letters_player' AS table_name, count(*) AS n FROM (SELECT DISTINCT * FROM letters_player) GROUP BY ALL
  UNION ALL SELECT shard_id, 'player_fashion', count(*) FROM (SELECT DISTINCT * FROM player_fashion) GROUP BY ALL
  UNION ALL SELECT shard_id, 'master_daily_target', count(*) FROM (SELECT DISTINCT * FROM master_daily_target) GROUP BY ALL
)
SELECT d.shard_id, d.table_name, d.n AS rows, r.n AS distinct_rows, d.n - r.n AS repeated_rows
FROM d JOIN r ON r.shard_id = d.shard_id AND r.table_name = d.table_name
