-- Entry-list state and element count of every prize-pool row.
SELECT shard_id, id,
       CASE WHEN info IS NULL THEN 'null'
            WHEN regexp_matches(info, '^\s*$') THEN 'blank'
            WHEN CASE WHEN coalesce(json_valid(info), false) THEN json_type(info) = 'ARRAY' ELSE false END THEN 'array'
            ELSE 'invalid' END AS info_state,
       CASE WHEN info IS NOT NULL AND NOT regexp_matches(info, '^\s*$')
                 AND CASE WHEN coalesce(json_valid(info), false) THEN json_type(info) = 'ARRAY' ELSE false END
            THEN CAST(json_array_length(info) AS INTEGER) END AS elements
FROM money_tree_reward
