"""Key rewriting: id offsets, source tags and dense re-keying."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shardmerge.functions.expressions import OFFSET_STEP, sequential_id
from shardmerge.plans.topology import POSITION, checked_broadcast
from shardmerge.session import shared_dir
from shardmerge.sources.tables import SHARD_COLUMN


def offset_by_position(rows: DataFrame, col: str, step: int = OFFSET_STEP) -> DataFrame:
    """Move ids out of the other shards' ranges: ``col + position * step``.

    Used both for a table's own ids and for the columns that reference them,
    so every child still finds its parent. A pair's secondary (position 1)
    moves by ``step``; shard k of a group by ``k * step``.
    """
    moved = F.col(col) + F.col(POSITION).cast("bigint") * F.lit(step).cast("bigint")
    return rows.withColumn(col, moved.cast(rows.schema[col].dataType))


def tag_source(rows: DataFrame, after: str, name: str = "server_id", source: str = SHARD_COLUMN) -> DataFrame:
    """Add the source server as a column right after ``after`` so equal keys
    from different servers can coexist, e.g. ``(username, server_id)``."""
    out = []
    for c in rows.columns:
        if c == source:
            continue
        out.append(F.col(c))
        if c == after:
            out.append(F.col(source).cast("int").alias(name))
    return rows.select(*out)


# Rows per hash bucket when numbering a shard in parallel: a shard with N rows
# is split into ceil(N / REKEY_BUCKET_ROWS) buckets. The bucket count depends
# only on the data, so reruns agree; changing this constant changes which row
# receives which number.
REKEY_BUCKET_ROWS = 1_000_000


@dataclass
class Rekeyed:
    rows: DataFrame
    check: DataFrame


def rekey_sequential(
    rows: DataFrame,
    id_col: str = "id",
    order_by=("create_time", "id"),
    old_id: str = "old_id",
    bucket_rows: int = REKEY_BUCKET_ROWS,
) -> Rekeyed:
    """Give every row of each shard the id ``<shard>0<n>`` with n = 1..N dense.

    A global ``row_number`` would put a whole shard into one task. Instead each
    shard is split into ``ceil(N / bucket_rows)`` hash buckets of its old id
    (so the result depends on the data only, never on partitioning), rows are
    numbered inside their bucket by ``order_by``, and each bucket adds the row
    count of the buckets before it, taken from a small per-bucket count table.
    A shard holding a third of all rows is thus numbered by many tasks of
    bounded size. Two runs on the same input give the same ids.

    ``check`` has one row per shard with the row counts before and after and
    whether the new numbers are exactly 1..N.
    """
    shard_sizes = rows.groupBy(SHARD_COLUMN).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(bucket_rows))).cast("long").alias("_buckets")
    )
    # one row per server, counted before it is broadcast: a join by server would put a large one into one task
    shared_dir(rows.sparkSession)
    shard_sizes = shard_sizes.checkpoint()
    bucketed = rows.join(checked_broadcast(shard_sizes, shard_sizes.count()), SHARD_COLUMN).withColumn(
        "_bucket", F.pmod(F.xxhash64(F.col(id_col)), F.col("_buckets")).cast("long")
    )
    sizes = bucketed.groupBy(SHARD_COLUMN, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(SHARD_COLUMN).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    inside = Window.partitionBy(SHARD_COLUMN, "_bucket").orderBy(*order_by)
    numbered = bucketed.withColumn("_rn", F.row_number().over(inside)).join(
        starts.select(SHARD_COLUMN, "_bucket", "_start"), [SHARD_COLUMN, "_bucket"]
    )
    n = F.col("_start") + F.col("_rn")
    out = []
    for c in rows.columns:
        if c == id_col:
            out.append(F.col(c).alias(old_id))
            out.append(sequential_id(F.col(SHARD_COLUMN), n).alias(id_col))
        else:
            out.append(F.col(c))
    rekeyed = numbered.select(*out, n.alias("_n"))
    counts_before = rows.groupBy(SHARD_COLUMN).agg(F.count(F.lit(1)).alias("rows_before"))
    counts_after = rekeyed.groupBy(SHARD_COLUMN).agg(
        F.count(F.lit(1)).alias("rows_after"),
        F.countDistinct("_n").alias("_distinct"),
        F.min("_n").alias("_min"),
        F.max("_n").alias("_max"),
    )
    check = counts_before.join(counts_after, SHARD_COLUMN, "full").select(
        SHARD_COLUMN,
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        (
            (F.coalesce("rows_before", F.lit(0)) == F.coalesce("rows_after", F.lit(0)))
            & (F.col("_distinct") == F.col("rows_after"))
            & (F.col("_min") == 1)
            & (F.col("_max") == F.col("rows_after"))
        ).alias("dense"),
    )
    return Rekeyed(rekeyed.drop("_n"), check)
