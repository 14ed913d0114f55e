"""Sources and sinks: shard tables in Parquet, JDBC databases, staged writes."""

from shardmerge.sources.jdbc import read_shard_jdbc, write_shard_jdbc
from shardmerge.sources.tables import (
    PLAN_TABLE,
    SHARD_COLUMN,
    SHARD_TABLES,
    Shards,
    list_shard_tables,
    list_tables,
    read_table,
    stream_table,
    table_path,
)

__all__ = [
    "PLAN_TABLE",
    "SHARD_COLUMN",
    "SHARD_TABLES",
    "Shards",
    "list_shard_tables",
    "list_tables",
    "read_shard_jdbc",
    "read_table",
    "stream_table",
    "table_path",
    "write_shard_jdbc",
]
