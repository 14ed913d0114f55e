-- A's prize-pool rows, A's latest row folded with B's latest pool and entries.
WITH n AS (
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
st AS (
  SELECT p.primary_server, p.secondary_server, a.id AS aid, a.ok AS aok, a.body AS abody, b.ok AS bok, b.body AS bbody,
         b.shard_id IS NOT NULL AS bpresent,
         CAST(trunc(coalesce(a.pool, 0)) AS BIGINT) AS pa, CAST(trunc(coalesce(b.pool, 0)) AS BIGINT) AS pb
  FROM merge_plan p JOIN latest a ON a.shard_id = p.primary_server
  LEFT JOIN latest b ON b.shard_id = p.secondary_server
),
upd AS (
  SELECT primary_server, secondary_server, aid,
         CASE WHEN pa = 0 THEN CAST(pb AS DOUBLE) ELSE CAST(pa + pb AS DOUBLE) END AS npool,
         CASE WHEN pa = 0 THEN '[' || bbody || ']'
              ELSE '[' || concat_ws(', ', nullif(abody, ''), nullif(bbody, '')) || ']' END AS ninfo
  FROM st
  WHERE bpresent AND pb <> 0 AND bok AND (pa = 0 OR aok)
)
SELECT p.primary_server, p.secondary_server, t.shard_id, t.id,
       CASE WHEN u.aid IS NOT NULL THEN u.npool ELSE t.pool END AS pool,
       CASE WHEN u.aid IS NOT NULL THEN u.ninfo ELSE t.info END AS info
FROM merge_plan p JOIN money_tree_reward t ON t.shard_id = p.primary_server
LEFT JOIN upd u ON u.primary_server = p.primary_server AND u.secondary_server = p.secondary_server AND u.aid = t.id
