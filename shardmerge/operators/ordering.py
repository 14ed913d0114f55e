"""Positions and running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardmerge.session import shared_dir

BEFORE, TOTAL = "_before", "_total"


def totals_before(rows: DataFrame, groups: list[str], order: list[Column], amount: Column | None = None) -> DataFrame:
    """``rows`` with the sum of ``amount`` over the group's earlier rows and over the whole group.

    The sums are in ``_before`` and ``_total``; without an ``amount`` each row
    counts 1, so ``_before`` is its position from 0. Rows are range-partitioned
    by group and order, so no task sorts a whole group: each slice of a group
    adds the totals of the slices before it, taken from a table with one row per
    slice and group. Null groups are groups of their own. Rows that tie in
    ``order`` are placed in any order, so give one that decides.
    """
    counted = rows.withColumn("_amount", F.lit(1).cast("long") if amount is None else amount)
    sliced = counted.repartitionByRange(*groups, *order).withColumn("_slice", F.spark_partition_id())
    shared_dir(rows.sparkSession)
    sliced = sliced.checkpoint()  # slices must not move when a lost task is run again
    keys = ["_slice", *groups]
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sliced.groupBy(*keys).agg(F.sum("_amount").alias("_sum"))
    sums = sums.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"),
        F.sum("_sum").over(whole).alias(TOTAL),
    )
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = sliced.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0)))
    same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    return placed.join(sums, same).select(*[F.col(f"`{c}`") for c in rows.columns], (F.col("_start") + F.col("_inside")).alias(BEFORE), TOTAL)
