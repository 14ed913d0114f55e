-- The root's latest prize-pool row after folding every shard's latest pool in group order.
WITH RECURSIVE walk(server, cur, hops) AS (
  SELECT s, s, 0 FROM (SELECT CAST(secondary_server AS INTEGER) AS s FROM merge_plan UNION SELECT primary_server FROM merge_plan)
  UNION ALL
  SELECT w.server, p.primary_server, w.hops + 1
  FROM walk w JOIN merge_plan p ON CAST(p.secondary_server AS INTEGER) = w.cur WHERE w.hops < 64
),
targets AS (SELECT server, arg_max(cur, hops) AS root_server, CAST(max(hops) AS INTEGER) AS hops FROM walk GROUP BY server),
members AS (
  SELECT root_server, server AS sid,
         row_number() OVER (PARTITION BY root_server ORDER BY server <> root_server, server) - 1 AS pos
  FROM targets
),
n AS (
  SELECT *, coalesce(TRY_CAST(nullif(regexp_extract(id, '^ *([+-]?[0-9]+)', 1), '') AS BIGINT), 0) AS num
  FROM money_tree_reward
),
latest AS (
  SELECT shard_id, id, pool, info,
         info IS NULL OR regexp_matches(info, '^\s*$')
           OR (CASE WHEN coalesce(json_valid(info), false) THEN json_type(info) = 'ARRAY' ELSE false END) AS ok,
         CASE WHEN info IS NULL OR regexp_matches(info, '^\s*$') THEN ''
              ELSE regexp_extract(info, '(?s)^\s*\[\s*(.*?)\s*\]\s*$', 1) END AS body
  FROM (SELECT *, row_number() OVER (PARTITION BY shard_id ORDER BY num DESC, id DESC) AS rn FROM n)
  WHERE rn = 1
),
mem AS (
  SELECT root_server, pos, sid FROM members
  UNION ALL
  SELECT shard_id, 0, shard_id FROM latest WHERE shard_id NOT IN (SELECT sid FROM members)
),
entries AS (
  SELECT mem.root_server, mem.pos, l.id, l.pool, l.info, l.ok, l.body, l.shard_id IS NOT NULL AS present
  FROM mem LEFT JOIN latest l ON l.shard_id = mem.sid
),
fold(root_server, pos, pool, body, valid, changed) AS (
  SELECT root_server, pos, pool, body, ok, false FROM entries WHERE pos = 0 AND present
  UNION ALL
  SELECT f.root_server, e.pos,
         CASE WHEN skip THEN f.pool WHEN pa = 0 THEN CAST(pb AS DOUBLE) ELSE CAST(pa + pb AS DOUBLE) END,
         CASE WHEN skip THEN f.body WHEN pa = 0 THEN e.body
              ELSE concat_ws(', ', nullif(f.body, ''), nullif(e.body, '')) END,
         CASE WHEN skip THEN f.valid ELSE true END,
         CASE WHEN skip THEN f.changed ELSE true END
  FROM fold f
  JOIN entries e ON e.root_server = f.root_server AND e.pos = f.pos + 1,
  LATERAL (SELECT CAST(trunc(coalesce(f.pool, 0)) AS BIGINT) AS pa, CAST(trunc(coalesce(e.pool, 0)) AS BIGINT) AS pb) v,
  LATERAL (SELECT (NOT e.present) OR v.pb = 0 OR (v.pa = 0 AND NOT e.ok) OR (v.pa <> 0 AND NOT (e.ok AND f.valid)) AS skip) k
),
final AS (SELECT root_server, arg_max(pool, pos) AS pool, arg_max(body, pos) AS body, arg_max(changed, pos) AS changed FROM fold GROUP BY root_server)
SELECT r.root_server, e.id,
       CASE WHEN r.changed THEN r.pool ELSE e.pool END AS pool,
       CASE WHEN r.changed THEN '[' || r.body || ']' ELSE e.info END AS info
FROM final r JOIN entries e ON e.root_server = r.root_server AND e.pos = 0
