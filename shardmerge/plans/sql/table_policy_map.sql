-- Merge policy of each shard table under the preset rule list.
SELECT table_name,
       CASE WHEN table_name IN ('player_newbie', 'guaji') THEN 'drop_blank_b'
            WHEN table_name = 'sequence' THEN 'keep_primary'
            WHEN table_name = 'money_tree_reward' THEN 'fold_latest'
            WHEN contains(table_name, 'rank') OR contains(table_name, 'tong_battle')
                 OR table_name IN ('sell_item_price', 'arena', 'player_rename') THEN 'reset'
            WHEN table_name IN ('auction_item', 'master_relation', 'auction_item_log', 'yunying_time') THEN 'offset_keys'
            WHEN table_name IN ('master_daily_target', 'master_graduate_target') THEN 'offset_references'
            WHEN table_name = 'player' THEN 'rename_secondary'
            WHEN table_name IN ('letters', 'letters_player') THEN 'notify'
            WHEN table_name = 'letters_last_check' THEN 'drop_blank_both'
            WHEN table_name = 'tong' THEN 'rename_both'
            WHEN table_name = 'title_fight' THEN 'drop_bots'
            ELSE 'append' END AS policy
FROM (VALUES ('player'), ('tong'), ('letters'), ('letters_player'), ('money_tree_reward'), ('master_relation'),
             ('master_daily_target'), ('title_fight'), ('wealth'), ('player_fashion'), ('account')) v(table_name)
