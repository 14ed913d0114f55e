-- Players whose server number differs from the shard storing them.
SELECT shard_id, id, name, server_id FROM player WHERE server_id <> shard_id
