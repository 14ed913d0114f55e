-- Leaderboard ids present in both servers of a pair before bot removal.
SELECT DISTINCT p.primary_server, p.secondary_server, a.player_id, starts_with(a.player_id, 'r') AS is_bot
FROM merge_plan p
JOIN title_fight a ON a.shard_id = p.primary_server
JOIN title_fight b ON b.shard_id = p.secondary_server AND b.player_id = a.player_id
