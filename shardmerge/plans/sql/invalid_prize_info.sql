-- Prize-pool rows whose entry list is neither missing, blank nor a valid JSON array.
SELECT * FROM money_tree_reward
WHERE info IS NOT NULL AND NOT regexp_matches(info, '^\s*$')
  AND NOT (CASE WHEN coalesce(json_valid(info), false) THEN json_type(info) = 'ARRAY' ELSE false END)
