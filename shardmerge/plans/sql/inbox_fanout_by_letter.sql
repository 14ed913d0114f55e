-- Inbox rows and distinct real recipients per shard and letter.
SELECT shard_id, letter_id, count(*) AS rows,
       count(DISTINCT CASE WHEN player_id <> '' THEN player_id END) AS recipients
FROM letters_player GROUP BY ALL
