-- Report of a whole-database merge: per pair and table, the policy, A's and B's input rows and the merged rows.
WITH sides AS (
  SELECT primary_server, secondary_server, primary_server AS sid, 0 AS pos FROM merge_plan
  UNION ALL
  SELECT primary_server, secondary_server, CAST(secondary_server AS INTEGER), 1 FROM merge_plan
),
tr AS (SELECT s.primary_server, s.secondary_server, s.pos, t.* FROM tong t JOIN sides s ON t.shard_id = s.sid),
coll AS (SELECT primary_server, secondary_server, name FROM tr WHERE name IS NOT NULL GROUP BY ALL HAVING min(pos) < max(pos)),
vouchers AS (
  SELECT primary_server, secondary_server, count(*) AS n FROM (
    SELECT DISTINCT tr.primary_server, tr.secondary_server, tr.shard_id, tr.owner_id
    FROM tr JOIN coll c ON c.primary_server = tr.primary_server AND c.secondary_server = tr.secondary_server AND c.name = tr.name
    WHERE tr.owner_id IS NOT NULL AND tr.owner_id <> '') GROUP BY ALL
),
counts AS (
  SELECT s.primary_server, s.secondary_server, 'player' AS table_name, count(*) FILTER (WHERE s.pos = 0) AS rows_a, count(*) FILTER (WHERE s.pos = 1) AS rows_b, 0 AS dropped FROM player t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
  UNION ALL SELECT s.primary_server, s.secondary_server, 'tong' AS table_name, count(*) FILTER (WHERE s.pos = 0) AS rows_a, count(*) FILTER (WHERE s.pos = 1) AS rows_b, 0 AS dropped FROM tong t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
  UNION ALL SELECT s.primary_server, s.secondary_server, 'letters' AS table_name, count(*) FILTER (WHERE s.pos = 0) AS rows_a, count(*) FILTER (WHERE s.pos = 1) AS rows_b, 0 AS dropped FROM letters t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
  UNION ALL SELECT s.primary_server, s.secondary_server, 'letters_player' AS table_name, count(*) FILTER (WHERE s.pos = 0) AS rows_a, count(*) FILTER (WHERE s.pos = 1) AS rows_b, count(*) FILTER (WHERE t.player_id = '') AS dropped FROM letters_player t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
  UNION ALL SELECT s.primary_server, s.secondary_server, 'money_tree_reward' AS table_name, count(*) FILTER (WHERE s.pos = 0) AS rows_a, count(*) FILTER (WHERE s.pos = 1) AS rows_b, count(*) FILTER (WHERE s.pos = 1) AS dropped FROM money_tree_reward t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
  UNION ALL SELECT s.primary_server, s.secondary_server, 'master_relation' AS table_name, count(*) FILTER (WHERE s.pos = 0) AS rows_a, count(*) FILTER (WHERE s.pos = 1) AS rows_b, 0 AS dropped FROM master_relation t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
  UNION ALL SELECT s.primary_server, s.secondary_server, 'master_daily_target' AS table_name, count(*) FILTER (WHERE s.pos = 0) AS rows_a, count(*) FILTER (WHERE s.pos = 1) AS rows_b, 0 AS dropped FROM master_daily_target t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
  UNION ALL SELECT s.primary_server, s.secondary_server, 'title_fight' AS table_name, count(*) FILTER (WHERE s.pos = 0) AS rows_a, count(*) FILTER (WHERE s.pos = 1) AS rows_b, count(*) FILTER (WHERE starts_with(t.player_id, 'r')) AS dropped FROM title_fight t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
  UNION ALL SELECT s.primary_server, s.secondary_server, 'wealth' AS table_name, count(*) FILTER (WHERE s.pos = 0) AS rows_a, count(*) FILTER (WHERE s.pos = 1) AS rows_b, 0 AS dropped FROM wealth t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
  UNION ALL SELECT s.primary_server, s.secondary_server, 'player_fashion' AS table_name, count(*) FILTER (WHERE s.pos = 0) AS rows_a, count(*) FILTER (WHERE s.pos = 1) AS rows_b, 0 AS dropped FROM player_fashion t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
  UNION ALL SELECT s.primary_server, s.secondary_server, 'account' AS table_name, count(*) FILTER (WHERE s.pos = 0) AS rows_a, count(*) FILTER (WHERE s.pos = 1) AS rows_b, 0 AS dropped FROM account t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
),
gen AS (
  SELECT primary_server, secondary_server, 'letters' AS table_name, 2 AS generated FROM merge_plan
  UNION ALL SELECT primary_server, secondary_server, 'letters_player', n FROM vouchers
)
SELECT c.primary_server, c.secondary_server, c.table_name,
       CASE c.table_name
            WHEN 'player' THEN 'rename_secondary'
            WHEN 'tong' THEN 'rename_both'
            WHEN 'letters' THEN 'notify'
            WHEN 'letters_player' THEN 'notify'
            WHEN 'money_tree_reward' THEN 'fold_latest'
            WHEN 'master_relation' THEN 'offset_keys'
            WHEN 'master_daily_target' THEN 'offset_references'
            WHEN 'title_fight' THEN 'drop_bots'
            WHEN 'wealth' THEN 'append'
            WHEN 'player_fashion' THEN 'append'
            WHEN 'account' THEN 'append'
       END AS policy,
       CAST(c.rows_a AS BIGINT) AS rows_a, CAST(c.rows_b AS BIGINT) AS rows_b,
       CAST(c.rows_a + c.rows_b - c.dropped + coalesce(g.generated, 0) AS BIGINT) AS rows_out
FROM counts c LEFT JOIN gen g
  ON g.primary_server = c.primary_server AND g.secondary_server = c.secondary_server AND g.table_name = c.table_name
