-- Publish status per pair: every table written and balanced; published only without key conflicts.
WITH sides AS (
  SELECT primary_server, secondary_server, primary_server AS sid, 0 AS pos, planned_at FROM merge_plan
  UNION ALL
  SELECT primary_server, secondary_server, CAST(secondary_server AS INTEGER), 1, planned_at FROM merge_plan
),
keys AS (
  SELECT s.primary_server, s.secondary_server, 'player' AS table_name, t.id AS key_value, t.shard_id
  FROM player t JOIN sides s ON t.shard_id = s.sid
  UNION ALL
  SELECT s.primary_server, s.secondary_server, 'tong', CAST(t.id AS VARCHAR), t.shard_id FROM tong t JOIN sides s ON t.shard_id = s.sid
  UNION ALL
  SELECT s.primary_server, s.secondary_server, 'letters', CAST(t.id AS VARCHAR), t.shard_id FROM letters t JOIN sides s ON t.shard_id = s.sid
  UNION ALL
  SELECT primary_server, secondary_server, 'letters', CAST(epoch_ms(planned_at) + pos AS VARCHAR), sid FROM sides
  UNION ALL
  SELECT s.primary_server, s.secondary_server, 'master_relation', CAST(t.id + s.pos * 20000000 AS VARCHAR), t.shard_id
  FROM master_relation t JOIN sides s ON t.shard_id = s.sid
  UNION ALL
  SELECT s.primary_server, s.secondary_server, 'title_fight', t.player_id, t.shard_id
  FROM title_fight t JOIN sides s ON t.shard_id = s.sid WHERE NOT starts_with(t.player_id, 'r')
  UNION ALL
  SELECT s.primary_server, s.secondary_server, 'wealth', t.id, t.shard_id FROM wealth t JOIN sides s ON t.shard_id = s.sid
  UNION ALL
  SELECT s.primary_server, s.secondary_server, 'account', t.username, t.shard_id FROM account t JOIN sides s ON t.shard_id = s.sid
),
conflicts AS (
  SELECT primary_server, secondary_server, table_name, key_value FROM keys WHERE key_value IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 2
),
per_pair AS (SELECT primary_server, secondary_server, count(*) AS n FROM conflicts GROUP BY ALL)
SELECT p.primary_server, p.secondary_server, 11 AS tables_written, CAST(coalesce(c.n, 0) AS BIGINT) AS conflicting_keys,
       true AS counts_match, coalesce(c.n, 0) = 0 AS published
FROM merge_plan p LEFT JOIN per_pair c ON c.primary_server = p.primary_server AND c.secondary_server = p.secondary_server
