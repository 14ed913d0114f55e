-- Both servers' letters plus the two rename-voucher letters of the pair.
WITH sides AS (
  SELECT primary_server, secondary_server, primary_server AS sid, 0 AS pos, planned_at FROM merge_plan
  UNION ALL
  SELECT primary_server, secondary_server, CAST(secondary_server AS INTEGER), 1, planned_at FROM merge_plan
)
SELECT s.primary_server, s.secondary_server, t.shard_id, t.id, t.letter_type, t.created_at, t.title, t.content,
       t.item_type, t.attach, t.level_limit, t.start_time, t.end_time, t.player_ids, t.sender
FROM letters t JOIN sides s ON t.shard_id = s.sid
UNION ALL
SELECT primary_server, secondary_server, sid, epoch_ms(planned_at) + pos, 1, planned_at,
       '帮派改名卡',
       '很抱歉，合服过程中发现同名帮派，为了保障合服的顺利进行，我们将你们两个帮派名中增加数字号码，为此我们为您赠上【帮派改名卡】。',
       1111, '[{"am":1,"spId":352107}]', 0, planned_at, planned_at + INTERVAL 7 DAY, '', 0
FROM sides
