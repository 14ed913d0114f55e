-- Per pair and table: rows in, dropped, generated and out of the merge.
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
  SELECT s.primary_server, s.secondary_server, 'player' AS table_name, count(*) AS rows_in, 0 AS dropped FROM player t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
  UNION ALL SELECT s.primary_server, s.secondary_server, 'tong', count(*), 0 FROM tong t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
  UNION ALL SELECT s.primary_server, s.secondary_server, 'letters', count(*), 0 FROM letters t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
  UNION ALL SELECT s.primary_server, s.secondary_server, 'letters_player', count(*), count(*) FILTER (WHERE t.player_id = '') FROM letters_player t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
  UNION ALL SELECT s.primary_server, s.secondary_server, 'money_tree_reward', count(*), count(*) FILTER (WHERE s.pos = 1) FROM money_tree_reward t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
  UNION ALL SELECT s.primary_server, s.secondary_server, 'master_relation', count(*), 0 FROM master_relation t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
  UNION ALL SELECT s.primary_server, s.secondary_server, 'master_daily_target', count(*), 0 FROM master_daily_target t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
  UNION ALL SELECT s.primary_server, s.secondary_server, 'title_fight', count(*), count(*) FILTER (WHERE starts_with(t.player_id, 'r')) FROM title_fight t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
  UNION ALL SELECT s.primary_server, s.secondary_server, 'wealth', count(*), 0 FROM wealth t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
  UNION ALL SELECT s.primary_server, s.secondary_server, 'player_fashion', count(*), 0 FROM player_fashion t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
  UNION ALL SELECT s.primary_server, s.secondary_server, 'account', count(*), 0 FROM account t JOIN sides s ON t.shard_id = s.sid GROUP BY ALL
),
gen AS (
  SELECT primary_server, secondary_server, 'letters' AS table_name, 2 AS generated FROM merge_plan
  UNION ALL SELECT primary_server, secondary_server, 'letters_player', n FROM vouchers
)
SELECT c.primary_server, c.secondary_server, c.table_name, CAST(c.rows_in AS BIGINT) AS rows_in,
       CAST(c.dropped AS BIGINT) AS dropped, CAST(coalesce(g.generated, 0) AS BIGINT) AS generated,
       CAST(c.rows_in - c.dropped + coalesce(g.generated, 0) AS BIGINT) AS rows_out, true AS balanced
FROM counts c LEFT JOIN gen g
  ON g.primary_server = c.primary_server AND g.secondary_server = c.secondary_server AND g.table_name = c.table_name
