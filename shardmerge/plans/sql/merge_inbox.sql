-- Both inboxes without '' recipients, plus the voucher deliveries.
WITH sides AS (
  SELECT primary_server, secondary_server, primary_server AS sid, 0 AS pos, planned_at FROM merge_plan
  UNION ALL
  SELECT primary_server, secondary_server, CAST(secondary_server AS INTEGER), 1, planned_at FROM merge_plan
),
r AS (SELECT s.primary_server, s.secondary_server, s.pos, s.planned_at, t.* FROM tong t JOIN sides s ON t.shard_id = s.sid),
coll AS (SELECT primary_server, secondary_server, name FROM r WHERE name IS NOT NULL GROUP BY ALL HAVING min(pos) < max(pos))
SELECT s.primary_server, s.secondary_server, t.shard_id, t.player_id, t.letter_id, t.status, t.expire
FROM letters_player t JOIN sides s ON t.shard_id = s.sid
WHERE t.player_id IS NULL OR t.player_id <> ''
UNION ALL
SELECT DISTINCT r.primary_server, r.secondary_server, r.shard_id, r.owner_id,
       epoch_ms(r.planned_at) + r.pos, 0, r.planned_at + INTERVAL 1 MONTH
FROM r JOIN coll c ON c.primary_server = r.primary_server AND c.secondary_server = r.secondary_server AND c.name = r.name
WHERE r.owner_id IS NOT NULL AND r.owner_id <> ''
