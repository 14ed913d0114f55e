-- Row count of every shard table per shard, 0 where a shard has none.
WITH c AS (
  SELECT shard_id, 'player' AS table_name, count(*) AS n FROM player GROUP BY ALL
  UNION ALL SELECT shard_id, 'tong', count(*) FROM tong GROUP BY ALL
  UNION ALL SELECT shard_id, 'letters', count(*) FROM letters GROUP BY ALL
  UNION ALL SELECT shard_id, 'letters_player', count(*) FROM letters_player GROUP BY ALL
  UNION ALL SELECT shard_id, 'money_tree_reward', count(*) FROM money_tree_reward GROUP BY ALL
  UNION ALL SELECT shard_id, 'master_relation', count(*) FROM master_relation GROUP BY ALL
  UNION ALL SELECT shard_id, 'master_daily_target', count(*) FROM master_daily_target GROUP BY ALL
  UNION ALL SELECT shard_id, 'title_fight', count(*) FROM title_fight GROUP BY ALL
  UNION ALL SELECT shard_id, 'wealth', count(*) FROM wealth GROUP BY ALL
  UNION ALL SELECT shard_id, 'player_fashion', count(*) FROM player_fashion GROUP BY ALL
  UNION ALL SELECT shard_id, 'account', count(*) FROM account GROUP BY ALL
),
s AS (SELECT DISTINCT shard_id FROM c),
t AS (SELECT DISTINCT table_name FROM c)
SELECT s.shard_id, t.table_name, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM s CROSS JOIN t LEFT JOIN c ON c.shard_id = s.shard_id AND c.table_name = t.table_name
