"""Duplicate and colliding names inside a merge unit.

All operators here take rows already tagged with their unit columns and
``_position`` (see :mod:`shardmerge.plans.topology`). Counting always goes
through a partial (map-side) aggregation first, so a name shared by a third
of all rows collapses to one row per task before the shuffle; the per-row
flag is then joined back from the small aggregated side.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardmerge.functions.expressions import server_suffix
from shardmerge.plans.topology import POSITION
from shardmerge.sources.tables import SHARD_COLUMN

KeyFn = Callable[[Column], Column]


def _exact(c: Column) -> Column:
    return c


def repeated_values(rows: DataFrame, unit, col: str, count_name: str = "count") -> DataFrame:
    """Non-NULL values of ``col`` held by two or more rows of a unit
    (``GROUP BY unit, col HAVING COUNT(*) > 1``)."""
    return (
        rows.where(F.col(col).isNotNull())
        .groupBy(*unit, col)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) >= 2)
    )


def suffix_repeated_names(
    rows: DataFrame,
    unit,
    name: str = "name",
    server: str = "server_id",
    key: KeyFn = _exact,
) -> DataFrame:
    """Suffix players whose name repeats once their server joins the unit.

    A row at position k > 0 whose ``server`` column equals its own shard, with
    a non-NULL name that occurs more than once among the rows at positions
    0..k (compared through ``key``), gets ``name || '_' || shard``. For a pair
    this is "B's players whose name occurs twice in A ∪ B"; rows carrying an
    older server number and all rows of position 0 keep their name, NULL names
    never change, and new names are not checked again.

    Adds a boolean ``_renamed`` column and the original name as ``_old_name``.
    """
    k = key(F.col(name))
    keyed = rows.withColumn("_key", k)
    per_position = keyed.where(F.col("_key").isNotNull()).groupBy(*unit, "_key", POSITION).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*unit, "_key").orderBy(POSITION).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    repeated = (
        per_position.withColumn("_upto", F.sum("_n").over(upto))
        .where((F.col(POSITION) > 0) & (F.col("_upto") >= 2))
        .select(*unit, "_key", POSITION, F.lit(True).alias("_dup"))
    )
    # Only rows of later shards carrying their own server number can change,
    # so only those are shuffled for the join; the rest pass straight through.
    can_change = F.coalesce((F.col(POSITION) > 0) & (F.col(server) == F.col(SHARD_COLUMN)) & F.col("_key").isNotNull(), F.lit(False))
    candidates = keyed.where(can_change).join(repeated, [*unit, "_key", POSITION], "left")
    unchanged = keyed.where(~can_change).withColumn("_dup", F.lit(None).cast("boolean"))
    marked = candidates.unionByName(unchanged)
    renamed = F.coalesce(F.col("_dup"), F.lit(False))
    return marked.select(
        *[
            F.when(renamed, server_suffix(F.col(c), F.col(SHARD_COLUMN))).otherwise(F.col(c)).alias(c) if c == name else F.col(c)
            for c in rows.columns
        ],
        renamed.alias("_renamed"),
        F.col(name).alias("_old_name"),
    )


def colliding_values(rows: DataFrame, unit, col: str) -> DataFrame:
    """Non-NULL values of ``col`` found in two or more shards of a unit.

    A value repeated inside one shard only does not collide.
    """
    return (
        rows.where(F.col(col).isNotNull())
        .groupBy(*unit, col)
        .agg(F.min(POSITION).alias("_first"), F.max(POSITION).alias("_last"))
        .where(F.col("_first") < F.col("_last"))
        .select(*unit, col)
    )


def first_positions(rows: DataFrame, unit, col: str) -> DataFrame:
    """Earliest position at which each non-NULL value of ``col`` occurs."""
    return rows.where(F.col(col).isNotNull()).groupBy(*unit, col).agg(F.min(POSITION).alias("_first"))


def mark_members(rows: DataFrame, keys: DataFrame, on, flag: str) -> DataFrame:
    """Left join ``rows`` to distinct ``keys`` and add a boolean ``flag``.

    ``keys`` must already be distinct on ``on`` so the join cannot multiply
    rows.
    """
    marker = keys.select(*on).withColumn(flag, F.lit(True))
    return rows.join(marker, list(on), "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def suffix_colliding_guilds(rows: DataFrame, unit, name: str = "name", owner_name: str = "owner_name") -> DataFrame:
    """Guild names and owner names after a merge of the unit's shards.

    * A non-NULL name found in two or more shards of the unit (original
      values) gets ``name || '_' || own shard``, once per guild.
    * A non-NULL owner name at position k > 0 that already occurs as an owner
      name at an earlier position gets ``owner_name || '_' || own shard``.

    For a pair: colliding guild names are suffixed on both sides, and only B's
    owner names can change. Adds ``_name_collides``, ``_owner_suffixed`` and
    the original values as ``_old_name`` and ``_old_owner_name``.
    """
    collide = colliding_values(rows, unit, name)
    owners = first_positions(rows, unit, owner_name)
    marked = mark_members(rows, collide, [*unit, name], "_name_collides")
    marked = marked.join(owners, [*unit, owner_name], "left")
    owner_hit = F.col(owner_name).isNotNull() & (F.col(POSITION) > F.col("_first"))
    out = []
    for c in rows.columns:
        if c == name:
            out.append(F.when(F.col("_name_collides"), server_suffix(F.col(c), F.col(SHARD_COLUMN))).otherwise(F.col(c)).alias(c))
        elif c == owner_name:
            out.append(F.when(owner_hit, server_suffix(F.col(c), F.col(SHARD_COLUMN))).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return marked.select(
        *out,
        F.col("_name_collides"),
        F.coalesce(owner_hit, F.lit(False)).alias("_owner_suffixed"),
        F.col(name).alias("_old_name"),
        F.col(owner_name).alias("_old_owner_name"),
    )

