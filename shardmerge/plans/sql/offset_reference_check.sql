-- Target rows finding a relation of their own or of the other source shard after the offset.
WITH sides AS (
  SELECT primary_server, secondary_server, primary_server AS sid, 0 AS pos FROM merge_plan
  UNION ALL
  SELECT primary_server, secondary_server, CAST(secondary_server AS INTEGER), 1 FROM merge_plan
),
tg AS (SELECT s.primary_server, s.secondary_server, t.shard_id, t.rid + s.pos * 20000000 AS rid
       FROM master_daily_target t JOIN sides s ON t.shard_id = s.sid),
rl AS (SELECT DISTINCT s.primary_server, s.secondary_server, t.shard_id, t.id + s.pos * 20000000 AS id
       FROM master_relation t JOIN sides s ON t.shard_id = s.sid),
per AS (
  SELECT tg.primary_server, tg.secondary_server,
         EXISTS (SELECT 1 FROM rl WHERE rl.primary_server = tg.primary_server AND rl.secondary_server = tg.secondary_server
                 AND rl.shard_id = tg.shard_id AND rl.id = tg.rid) AS own,
         EXISTS (SELECT 1 FROM rl WHERE rl.primary_server = tg.primary_server AND rl.secondary_server = tg.secondary_server
                 AND rl.shard_id <> tg.shard_id AND rl.id = tg.rid) AS other
  FROM tg
)
SELECT p.primary_server, p.secondary_server,
       CAST(count(per.primary_server) AS BIGINT) AS children,
       CAST(coalesce(sum(CASE WHEN per.own THEN 1 ELSE 0 END), 0) AS BIGINT) AS matched_own,
       CAST(coalesce(sum(CASE WHEN per.other THEN 1 ELSE 0 END), 0) AS BIGINT) AS matched_other
FROM merge_plan p LEFT JOIN per ON per.primary_server = p.primary_server AND per.secondary_server = p.secondary_server
GROUP BY p.primary_server, p.secondary_server
