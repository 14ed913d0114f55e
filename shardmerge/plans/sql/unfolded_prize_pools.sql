-- Pairs whose prize-pool fold was skipped: a server has no rows, or an entry list the fold needs is invalid.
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
         b.shard_id IS NOT NULL AS bpresent, a.shard_id IS NOT NULL AS apresent,
         CAST(trunc(coalesce(a.pool, 0)) AS BIGINT) AS pa, CAST(trunc(coalesce(b.pool, 0)) AS BIGINT) AS pb
  FROM merge_plan p LEFT JOIN latest a ON a.shard_id = p.primary_server
  LEFT JOIN latest b ON b.shard_id = p.secondary_server
)
SELECT primary_server, secondary_server, CAST(secondary_server AS INTEGER) AS shard_id,
       CASE WHEN bpresent AND apresent THEN 'invalid_info' ELSE 'no_rows' END AS reason,
       CASE WHEN NOT bpresent OR (apresent AND NOT bok) THEN CAST(secondary_server AS INTEGER) ELSE primary_server END AS at_fault
FROM st
WHERE NOT bpresent OR (pb <> 0 AND (NOT apresent OR NOT bok OR (pa <> 0 AND NOT aok)))
