"""Writing tables: always to a new location, never over existing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(spark: SparkSession, df: DataFrame, path: str, partition_by=(), fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path``, which must not exist yet, partitioned by
    ``partition_by``; return the written data read back with ``df``'s schema
    (a table without rows leaves no part files to infer one from)."""
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return spark.read.schema(df.schema).format(fmt).load(path).select(*df.columns)
