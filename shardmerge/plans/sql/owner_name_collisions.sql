-- B's guilds whose owner name equals an owner name among A's guilds.
SELECT p.primary_server, p.secondary_server, b.id, b.owner_name,
       b.owner_name || '_' || CAST(p.secondary_server AS VARCHAR) AS new_owner_name
FROM merge_plan p JOIN tong b ON b.shard_id = p.secondary_server
WHERE b.owner_name IS NOT NULL
  AND EXISTS (SELECT 1 FROM tong a WHERE a.shard_id = p.primary_server AND a.owner_name = b.owner_name)
