"""Prize-pool accumulator: latest rows and the fold of pools into one row.

Each server keeps a running prize pool in the row with the greatest numeric
id; merging servers folds the other servers' latest pools and entry lists
into the receiving server's latest row, and copies none of their rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardmerge.functions.expressions import leading_integer
from shardmerge.functions.jsonarray import array_body, concat_bodies, usable_entries, wrap_body
from shardmerge.plans.topology import POSITION, Membership
from shardmerge.sources.tables import SHARD_COLUMN


def latest_rows(rows: DataFrame, id_col: str = "id", scope=(SHARD_COLUMN,)) -> DataFrame:
    """The latest row of each shard: greatest number read from the id text
    (see :func:`leading_integer`), ties going to the greater id text.

    Two hash aggregations instead of a sort: the greatest number per shard
    first, then the tie-break among the few rows carrying it.
    """
    numbered = rows.withColumn("_num", leading_integer(F.col(id_col)))
    best = numbered.groupBy(*scope).agg(F.max("_num").alias("_num"))
    candidates = numbered.join(best, [*scope, "_num"], "left_semi")
    others = [c for c in rows.columns if c not in scope and c != id_col]
    picked = candidates.groupBy(*scope).agg(F.max(F.struct(F.col(id_col), *[F.col(c) for c in others])).alias("_row"))
    return picked.select(*scope, *[F.col(f"_row.{c}").alias(c) for c in [id_col, *others]])


@dataclass
class Fold:
    """``folded``: one row per unit with the receiving shard, its latest id and
    the new pool and entries (``changed`` says whether anything was folded).
    ``skipped``: unit, shard and reason for every shard left out of the fold,
    and in ``at_fault`` the shard whose data stopped it."""

    folded: DataFrame
    skipped: DataFrame


def _state(pool: Column, body: Column, valid: Column, changed: Column, skipped: Column) -> Column:
    return F.struct(
        pool.cast("double").alias("pool"),
        body.cast("string").alias("body"),
        valid.cast("boolean").alias("valid"),
        changed.cast("boolean").alias("changed"),
        skipped.alias("skipped"),
    )


def fold_pools(latest: DataFrame, members: Membership) -> Fold:
    """Fold the latest pools of every unit's shards in position order.

    Start from position 0's latest row. For each later shard with pools
    truncated toward zero (NULL = 0), ``pa`` the current and ``pb`` the
    shard's: a shard without rows is skipped; ``pb = 0`` changes nothing;
    ``pa = 0`` takes ``pb`` and the shard's entries; otherwise the pool becomes
    ``pa + pb`` and the entries are the current ones followed by the shard's.
    NULL or blank entries count as ``[]``; a needed entry list that is not a
    JSON array skips the shard. So does a receiving shard without any row, which
    has nothing to fold into. Element text is kept exactly.

    Each unit holds one latest row per shard, so the list folded per unit is
    bounded by the unit's shard count; the fold itself is Spark's
    ``aggregate`` higher-order function, evaluated in the JVM.
    """
    unit = members.unit
    covered = members.covering(latest)
    entry = covered.join(latest.withColumn("_present", F.lit(True)), SHARD_COLUMN, "left").select(
        *unit,
        F.struct(
            F.col(POSITION).alias("position"),
            F.col(SHARD_COLUMN).cast("int").alias("shard_id"),
            F.coalesce(F.col("_present"), F.lit(False)).alias("present"),
            F.col("id").alias("id"),
            F.col("pool").alias("pool"),
            F.col("info").alias("info"),
            usable_entries(F.col("info")).alias("valid"),
            array_body(F.col("info")).alias("body"),
        ).alias("e"),
    )
    lists = entry.groupBy(*unit).agg(F.array_sort(F.collect_list("e")).alias("entries"))
    head = F.col("entries")[0]
    lists = lists.where(head["position"] == 0)
    skipped_type = "array<struct<shard_id:int,reason:string,at_fault:int>>"
    init = _state(head["pool"], head["body"], head["valid"], F.lit(False), F.expr(f"cast(array() as {skipped_type})"))

    def step(acc, x):
        pa = F.coalesce(acc["pool"], F.lit(0.0)).cast("long")
        pb = F.coalesce(x["pool"], F.lit(0.0)).cast("long")

        def skip(reason, at_fault):
            entry = F.struct(x["shard_id"].alias("shard_id"), F.lit(reason).alias("reason"), at_fault["shard_id"].alias("at_fault"))
            return _state(acc["pool"], acc["body"], acc["valid"], acc["changed"], F.concat(acc["skipped"], F.array(entry)))

        take_b = _state(pb, x["body"], F.lit(True), F.lit(True), acc["skipped"])
        add = _state(pa + pb, concat_bodies(acc["body"], x["body"]), F.lit(True), F.lit(True), acc["skipped"])
        return (
            F.when(~x["present"], skip("no_rows", x))
            .when(pb == 0, acc)
            .when(~head["present"], skip("no_rows", head))
            .when(~x["valid"], skip("invalid_info", x))
            .when(pa == 0, take_b)
            .when(~acc["valid"], skip("invalid_info", head))
            .otherwise(add)
        )

    tail = F.filter(F.col("entries"), lambda e: e["position"] > 0)
    folded = lists.select(
        *unit,
        head["shard_id"].alias(SHARD_COLUMN),
        head["present"].alias("_present"),
        head["id"].alias("id"),
        head["pool"].alias("_old_pool"),
        head["info"].alias("_old_info"),
        F.aggregate(tail, init, step).alias("_s"),
    )
    result = folded.select(
        *unit,
        SHARD_COLUMN,
        "id",
        F.when(F.col("_s.changed"), F.col("_s.pool")).otherwise(F.col("_old_pool")).alias("pool"),
        F.when(F.col("_s.changed"), wrap_body(F.col("_s.body"))).otherwise(F.col("_old_info")).alias("info"),
        F.col("_s.changed").alias("changed"),
        F.col("_s.skipped").alias("_skipped"),
        "_present",
    )
    skipped = result.select(*unit, F.explode("_skipped").alias("_k")).select(*unit, "_k.*")
    return Fold(result.where("_present").drop("_skipped", "_present"), skipped)
