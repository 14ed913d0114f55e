-- Each shard's prize-pool row with the greatest numeric id, ties to the greater id text.
WITH n AS (
  SELECT *, coalesce(TRY_CAST(nullif(regexp_extract(id, '^ *([+-]?[0-9]+)', 1), '') AS BIGINT), 0) AS num
  FROM money_tree_reward
)
SELECT shard_id, id, pool, info FROM (
  SELECT *, row_number() OVER (PARTITION BY shard_id ORDER BY num DESC, id DESC) AS rn FROM n
) WHERE rn = 1
