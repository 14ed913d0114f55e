"""Checks and summaries of a merge, per merge unit.

:func:`table_accounts` is the bookkeeping used both before a merge (to show
what it will do) and after writing (to prove nothing was lost): for every
unit and table, rows in, rows dropped by a rule, rows generated and rows out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardmerge.functions.expressions import is_bot_id
from shardmerge.operators.clean import drop_orphans
from shardmerge.operators.collisions import repeated_values
from shardmerge.operators.keys import offset_by_position
from shardmerge.plans import rules
from shardmerge.plans.audits import REFERENCES
from shardmerge.plans.policies import policy_for
from shardmerge.plans.topology import PAIR_UNIT, POSITION, Membership, load_plan
from shardmerge.sources.layouts import ColumnCheck
from shardmerge.sources.tables import SHARD_COLUMN, SHARD_TABLES, Shards, list_shard_tables

U = list(PAIR_UNIT)

# Key of each merged table whose repeats the pre-publish check reports.
MERGED_KEYS = (
    ("player", "id"),
    ("tong", "id"),
    ("letters", "id"),
    ("master_relation", "id"),
    ("title_fight", "player_id"),
    ("wealth", "id"),
    ("account", "username"),
)


KEYS_A_TASK = 500_000  # keys that a task groups at once, which fit in its memory


def key_repeats(merged: DataFrame, unit, table: str, key: str) -> DataFrame:
    """Key values held by two or more rows of one merged table, with the least
    and greatest source shard."""
    return _repeats(_keys(merged, unit, table, key), unit)


def _keys(merged: DataFrame, unit, table: str, key) -> DataFrame:
    """Key values of one table as text; a composite key (a tuple of columns)
    is joined with '|' and counts only when all its parts are non-NULL."""
    parts = [key] if isinstance(key, str) else list(key)
    present = F.lit(True)
    for p in parts:
        present = present & F.col(p).isNotNull()
    value = F.col(parts[0]).cast("string") if len(parts) == 1 else F.concat_ws("|", *[F.col(p).cast("string") for p in parts])
    # Tables tagged with their source server carry it as server_id instead.
    source = F.col(SHARD_COLUMN) if SHARD_COLUMN in merged.columns else F.col("server_id")
    return merged.where(present).select(
        *unit, F.lit(table).alias("table_name"), value.alias("key_value"), source.alias(SHARD_COLUMN)
    )


def _repeats(keys: DataFrame, unit) -> DataFrame:
    return (
        keys.groupBy(*unit, "table_name", "key_value")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(SHARD_COLUMN).cast("int").alias("first_shard"),
            F.max(SHARD_COLUMN).cast("int").alias("last_shard"),
        )
        .where(F.col("row_count") >= 2)
    )


def merged_key_conflicts(merged: dict, unit, keys_of=MERGED_KEYS, rows: int | None = None) -> DataFrame:
    """Key repeats over the merged tables in ``merged`` (name → DataFrame).

    The keys of all tables are tagged and unioned first, so one aggregation
    (one shuffle) covers every table. ``rows``, the number of rows if known,
    sets the number of tasks: keys are mostly unique and compress well, so parts
    made by their size on disk would hold too many to group in memory.
    """
    keys = [_keys(merged[t], unit, t, k) for t, k in keys_of if t in merged]
    if not keys:  # none of the tables has a key
        return _repeats(_keys(next(iter(merged.values())).limit(0), unit, "", SHARD_COLUMN), unit)
    found = reduce(DataFrame.unionByName, keys)
    if rows is not None:
        found = found.repartition(rows // KEYS_A_TASK + 1, "key_value")  # which also serves the grouping below
    return _repeats(found, unit)


def _tagged(df: DataFrame | None, unit, table: str, kind) -> DataFrame | None:
    if df is None:
        return None
    return df.select(*unit, F.lit(table).alias("table_name"), (kind if not isinstance(kind, str) else F.lit(kind)).alias("_kind"))


def table_accounts(shards: Shards, m: Membership, tables=SHARD_TABLES, options: rules.Options = rules.Options(), merged: dict | None = None) -> DataFrame:
    """One row per unit and table: policy, rows of position 0 (``rows_a``), of
    the other positions (``rows_b``), ``rows_in``, ``dropped``, ``generated``
    and ``rows_out`` of the merge result.

    Input, dropped, generated and output rows of every table are tagged and
    unioned, then counted in one aggregation; partial aggregation reduces each
    scan to a handful of rows before the only shuffle. ``merged`` optionally
    supplies the already computed :class:`Merged` per table, so the output
    counts can come from written data.
    """
    unit = list(m.unit)
    parts = []
    for t in tables:
        result = merged[t] if merged and t in merged else rules.apply_policy(policy_for(t), t, shards, m, options)
        side = F.when(F.col(POSITION) == 0, F.lit("rows_a")).otherwise(F.lit("rows_b"))
        parts.append(_tagged(m.attach(shards.table(t)), unit, t, side))
        for df, kind in ((result.dropped, "dropped"), (result.generated, "generated"), (result.out, "rows_out")):
            tagged = _tagged(df, unit, t, kind)
            if tagged is not None:
                parts.append(tagged)
    kinds = ["rows_a", "rows_b", "dropped", "generated", "rows_out"]
    counts = reduce(DataFrame.unionByName, parts).groupBy(*unit, "table_name").agg(
        *[F.count(F.when(F.col("_kind") == k, 1)).alias(k) for k in kinds]
    )
    policies = F.create_map(*[x for t in tables for x in (F.lit(t), F.lit(policy_for(t)))])
    grid = m.units().select(*unit, F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"))
    out = grid.join(counts, [*unit, "table_name"], "left").select(
        *unit,
        "table_name",
        policies[F.col("table_name")].alias("policy"),
        *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in kinds],
    )
    return out.withColumn("rows_in", F.col("rows_a") + F.col("rows_b"))


def key_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Keys that would occur more than once in each pair's merged tables."""
    shards = Shards(spark, location)
    m = load_plan(spark, location).pairs()
    merged = {
        "player": rules.merge_players(shards, m).out,
        "tong": rules.merge_guilds(shards, m).out,
        "letters": rules.merge_letters(shards, m).out,
        "master_relation": rules.merge_offset(shards, m, "master_relation", "id").out,
        "title_fight": rules.merge_title_fight(shards, m).out,
        "wealth": rules.append(shards, m, "wealth").out,
        "account": rules.merge_accounts(shards, m).out,
    }
    return merged_key_conflicts(merged, U)


def column_mismatch_check(spark: SparkSession, location: str) -> DataFrame:
    """Columns that one server of a planned pair lacks or stores in another type.

    Such a pair can't be merged. ``values_at_risk`` counts what the merge would
    lose: the column's values in the server that has it, or in B if types differ.
    """
    m = load_plan(spark, location).pairs()
    found = ColumnCheck(spark, location, list_shard_tables(spark, location), m.df, U, POSITION).differences()
    no_a, no_b = F.col("type_a").isNull(), F.col("type_b").isNull()
    problem = F.when(no_a, "missing_in_primary").when(no_b, "missing_in_secondary").otherwise("type_differs")
    return found.select(*U, "table_name", "column_name", problem.alias("problem"), F.when(no_b, F.col("values_a")).otherwise(F.col("values_b")).alias("values_at_risk"))


# What the references in REFERENCES point at: parent table → its key.
PARENT_KEYS = {"player": "id", "letters": "id", "master_relation": "id"}


def false_parent_report(spark: SparkSession, location: str) -> DataFrame:
    """References that equal a key of the pair's other server once both share a database.

    Relation ids and their references count as moved by the merge. Every table is
    read once: its keys and its references become entries of one index, which is
    grouped by value. Entries are counted first, so a value that very many rows
    hold is one entry, and a value has at most one per reference and server.
    """
    shards, m = Shards(spark, location), load_plan(spark, location).pairs()
    parts = []
    for table in sorted({t for t, *_ in REFERENCES} | set(PARENT_KEYS)):
        own = [(parent, fk, f"{t}.{fk}") for t, fk, parent, _ in REFERENCES if t == table]
        if table in PARENT_KEYS:
            own.append((table, PARENT_KEYS[table], None))
        rows = m.attach(shards.table(table).select(SHARD_COLUMN, *{c for _, c, _ in own}))
        for moved, column in (("master_relation", "id"), ("master_daily_target", "rid")):
            rows = offset_by_position(rows, column) if table == moved else rows
        entry = [F.struct(F.lit(parent).alias("parent"), F.col(c).cast("string").alias("key_value"), F.lit(name).cast("string").alias("reference")) for parent, c, name in own]
        parts.append(rows.select(*U, SHARD_COLUMN, POSITION, F.inline(F.array(*entry))))
    entries = reduce(DataFrame.unionByName, parts).where(F.col("key_value").isNotNull())
    counted = entries.groupBy(*U, "parent", "key_value", "reference", SHARD_COLUMN, POSITION).agg(F.count(F.lit(1)).alias("row_count"))
    is_key, is_reference = F.col("reference").isNull(), F.col("reference").isNotNull()
    found = counted.groupBy(*U, "key_value", "parent").agg(
        F.collect_set(F.when(is_key, F.col(POSITION))).alias("_keys"),
        F.collect_list(F.when(is_reference, F.struct("reference", SHARD_COLUMN, POSITION, "row_count"))).alias("_references"),
    )
    other = found.where(F.size("_keys") > 0).select(*U, "key_value", "_keys", F.inline("_references")).where(F.array_contains("_keys", 1 - F.col(POSITION)))
    return other.select(*U, "reference", SHARD_COLUMN, "key_value", "row_count", F.array_contains("_keys", F.col(POSITION)).alias("has_own_parent"))


def reconcile_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Per pair and merged table: rows in − dropped + generated = rows out."""
    shards = Shards(spark, location)
    m = load_plan(spark, location).pairs()
    acc = table_accounts(shards, m)
    return acc.select(
        *U,
        "table_name",
        "rows_in",
        "dropped",
        "generated",
        "rows_out",
        (F.col("rows_in") - F.col("dropped") + F.col("generated") == F.col("rows_out")).alias("balanced"),
    )


def merge_readiness_report(spark: SparkSession, location: str) -> DataFrame:
    """Before a merge: how many rows each cleaning and renaming rule will
    touch in each pair, and how many keys will clash."""
    from shardmerge.plans import pairs

    shards = Shards(spark, location)
    m = load_plan(spark, location).pairs()
    players = m.attach(shards.table("player"))
    renamed = rules.merge_players(shards, m).side.where("_renamed")
    guilds = rules.guild_collisions(shards, m)
    inbox = m.attach(shards.table("letters_player"))
    titles = m.attach(shards.table("title_fight"))
    orphans = m.attach(drop_orphans(shards.table("player_fashion"), shards.table("player"), "player_id", "id").dropped)
    metrics = {
        "names_duplicated": repeated_values(players, U, "name"),
        "players_renamed": renamed,
        "guilds_colliding": guilds.where("_name_collides"),
        "owner_names_suffixed": pairs.owner_name_collisions(spark, location),
        "vouchers": rules.merge_inbox(shards, m).generated,
        "blank_recipients": inbox.where(F.col("player_id") == ""),
        "bot_rows": titles.where(is_bot_id("player_id")),
        "fashion_orphans": orphans,
        "key_conflicts": key_conflicts(spark, location),
    }
    tagged = reduce(DataFrame.unionByName, [df.select(*U, F.lit(n).alias("_metric")) for n, df in metrics.items()])
    counts = tagged.groupBy(*U).agg(*[F.count(F.when(F.col("_metric") == n, 1)).alias(n) for n in metrics])
    out = m.units().select(*U).join(counts, U, "left")
    return out.select(*U, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in metrics])
