"""Reading a live server database over JDBC.

Each table is read in parallel ranges of a numeric column, so no single task
pulls a whole table. Text is decoded by the driver as UTF-8 (for MySQL the
URL should carry ``useUnicode=true&characterEncoding=utf8``), so Chinese
names arrive intact. The rows are tagged with the server's ``shard_id`` so
they stack with other servers' tables exactly like the Parquet dumps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardmerge.sources.tables import SHARD_COLUMN


def read_shard_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    server_id: int,
    partition_column: str | None = None,
    num_partitions: int = 16,
    options: dict | None = None,
) -> DataFrame:
    """Read ``table`` of one server database, split on ``partition_column``.

    The range bounds are taken from the database itself with one
    ``MIN``/``MAX`` query, so the parallel ranges cover every row. Without a
    partition column the table is read by a single task.
    """
    opts = dict(options or {})

    def reader():
        return spark.read.format("jdbc").option("url", url).options(**opts)

    if partition_column is None:
        df = reader().option("dbtable", table).load()
    else:
        bounds = (
            reader().option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
            .load()
            .collect()[0]
        )
        lo, hi = bounds[0], bounds[1]
        if lo is None:
            df = reader().option("dbtable", table).load()
        else:
            df = (
                reader().option("dbtable", table)
                .option("partitionColumn", partition_column)
                .option("lowerBound", str(lo))
                .option("upperBound", str(int(hi) + 1))
                .option("numPartitions", str(num_partitions))
                .load()
            )
    return df.select(F.lit(int(server_id)).cast("int").alias(SHARD_COLUMN), *[F.col(c) for c in df.columns if c != SHARD_COLUMN])


def write_shard_jdbc(df: DataFrame, url: str, table: str, options: dict | None = None) -> None:
    """Write merged rows to a new table of a relational database (the table
    must not exist; a JDBC target is not transactional across tables, so
    write to staging tables and switch over only after the checks pass)."""
    df.write.format("jdbc").option("url", url).option("dbtable", table).options(**(options or {})).mode("errorifexists").save()
