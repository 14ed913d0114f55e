-- One rename-voucher letter per server of each plan pair.
WITH sides AS (
  SELECT primary_server, secondary_server, primary_server AS sid, 0 AS pos, planned_at FROM merge_plan
  UNION ALL
  SELECT primary_server, secondary_server, CAST(secondary_server AS INTEGER), 1, planned_at FROM merge_plan
)
SELECT primary_server, secondary_server, sid AS shard_id, epoch_ms(planned_at) + pos AS id,
       1 AS letter_type, planned_at AS created_at,
       '帮派改名卡' AS title,
       '很抱歉，合服过程中发现同名帮派，为了保障合服的顺利进行，我们将你们两个帮派名中增加数字号码，为此我们为您赠上【帮派改名卡】。' AS content,
       1111 AS item_type, '[{"am":1,"spId":352107}]' AS attach, 0 AS level_limit,
       planned_at AS start_time, planned_at + INTERVAL 7 DAY AS end_time, '' AS player_ids, 0 AS sender
FROM sides
