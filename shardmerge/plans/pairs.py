"""Pair merges: every merge_plan row merges B = secondary_server into
A = primary_server, each row computed alone from the input tables.

Every function takes ``(spark, location)``, where ``location`` holds the
stacked shard tables and ``merge_plan``, and returns a lazy DataFrame whose
first columns are ``primary_server`` and ``secondary_server``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardmerge.functions.expressions import is_bot_id, server_suffix
from shardmerge.operators.clean import drop_orphans
from shardmerge.operators.collisions import repeated_values
from shardmerge.operators.notices import voucher_deliveries, voucher_letters
from shardmerge.plans import rules
from shardmerge.plans.topology import PAIR_UNIT, POSITION, Membership, load_plan
from shardmerge.sources.tables import SHARD_COLUMN, Shards

U = list(PAIR_UNIT)


def _setup(spark: SparkSession, location: str) -> tuple[Shards, Membership]:
    shards = Shards(spark, location)
    return shards, load_plan(spark, location).pairs()


# --- players -----------------------------------------------------------------


def merge_players(spark: SparkSession, location: str) -> DataFrame:
    """Merged players of each pair: B's players whose name occurs twice or more
    in A ∪ B (exact text) and whose server_id is B get ``name_B``."""
    shards, m = _setup(spark, location)
    return rules.merge_players(shards, m).out


def merge_players_collated(spark: SparkSession, location: str) -> DataFrame:
    """As :func:`merge_players`, with names compared ignoring trailing spaces
    and case, as a case-insensitive padded collation compares them."""
    shards, m = _setup(spark, location)
    return rules.merge_players(shards, m, loose=True).out.select(*U, SHARD_COLUMN, "id", "name", "server_id")


def duplicate_player_names(spark: SparkSession, location: str) -> DataFrame:
    """Names held by two or more players of A ∪ B, with their count."""
    shards, m = _setup(spark, location)
    return repeated_values(m.attach(shards.table("player")), U, "name").select(*U, "name", "count")


def players_to_rename(spark: SparkSession, location: str) -> DataFrame:
    """Audit table of the players the merge suffixes: id, old and new name."""
    shards, m = _setup(spark, location)
    side = rules.merge_players(shards, m).side
    return side.where("_renamed").select(
        *U, "id", F.col("_old_name").alias("name"), F.col("name").alias("new_name")
    )


def leftover_duplicate_names(spark: SparkSession, location: str) -> DataFrame:
    """Names still shared by several players after the rename."""
    shards, m = _setup(spark, location)
    return repeated_values(rules.merge_players(shards, m).out, U, "name").select(*U, "name", "count")


# --- guilds and notices --------------------------------------------------------


def merge_guilds(spark: SparkSession, location: str) -> DataFrame:
    """Merged guilds: names found in both servers suffixed on both sides, and
    B's owner names that an owner in A already uses suffixed with B."""
    shards, m = _setup(spark, location)
    return rules.merge_guilds(shards, m).out


def guild_name_collisions(spark: SparkSession, location: str) -> DataFrame:
    """Guilds of either side whose name also exists on the other side."""
    shards, m = _setup(spark, location)
    tagged = rules.guild_collisions(shards, m)
    return tagged.where("_name_collides").select(*U, SHARD_COLUMN, "id", F.col("_old_name").alias("name"), "owner_id")


def owner_name_collisions(spark: SparkSession, location: str) -> DataFrame:
    """B's guilds whose owner name is already an owner name among A's guilds."""
    shards, m = _setup(spark, location)
    rows = m.attach(shards.table("tong"))
    a_owners = rows.where(F.col(POSITION) == 0).where(F.col("owner_name").isNotNull()).select(*U, "owner_name").distinct()
    b = rows.where(F.col(POSITION) == 1).join(a_owners, [*U, "owner_name"], "left_semi")
    return b.select(*U, "id", "owner_name", server_suffix("owner_name", "secondary_server").alias("new_owner_name"))


def leftover_duplicate_guild_names(spark: SparkSession, location: str) -> DataFrame:
    """Guild names still shared by several guilds after both sides were suffixed."""
    shards, m = _setup(spark, location)
    return repeated_values(rules.merge_guilds(shards, m).out, U, "name").select(*U, "name", "count")


def guild_rename_letters(spark: SparkSession, location: str) -> DataFrame:
    """One rename-voucher letter per server of each pair."""
    _, m = _setup(spark, location)
    return voucher_letters(m.df, U)


def notify_guild_collisions(spark: SparkSession, location: str) -> DataFrame:
    """Voucher deliveries to every owner of a colliding guild, on their side."""
    shards, m = _setup(spark, location)
    return voucher_deliveries(rules.guild_collisions(shards, m), U)


def merge_letters(spark: SparkSession, location: str) -> DataFrame:
    """Both servers' letters plus the two voucher letters."""
    shards, m = _setup(spark, location)
    return rules.merge_letters(shards, m).out


def merge_inbox(spark: SparkSession, location: str) -> DataFrame:
    """Both inboxes without blank recipients, plus the voucher deliveries."""
    shards, m = _setup(spark, location)
    return rules.merge_inbox(shards, m).out


# --- prize pool ----------------------------------------------------------------


def fold_prize_pool(spark: SparkSession, location: str) -> DataFrame:
    """A's prize-pool rows with B's latest pool folded into A's latest row."""
    shards, m = _setup(spark, location)
    return rules.fold_prize_pool(shards, m).out


def unfolded_prize_pools(spark: SparkSession, location: str) -> DataFrame:
    """Pairs whose fold was skipped, with the shard and the reason."""
    shards, m = _setup(spark, location)
    return rules.fold_prize_pool(shards, m).side


# --- ids and references --------------------------------------------------------


def merge_master_relations(spark: SparkSession, location: str) -> DataFrame:
    """Mentor relations with B's ids moved up by 20,000,000."""
    shards, m = _setup(spark, location)
    return rules.merge_offset(shards, m, "master_relation", "id").out


def merge_master_targets(spark: SparkSession, location: str) -> DataFrame:
    """Mentor targets with B's relation references moved by the same amount."""
    shards, m = _setup(spark, location)
    return rules.merge_offset(shards, m, "master_daily_target", "rid").out


def offset_reference_check(spark: SparkSession, location: str) -> DataFrame:
    """Per pair: target rows, those finding a relation of their own shard and
    those finding one of the other shard (a false parent) after the offset."""
    shards, m = _setup(spark, location)
    targets = rules.merge_offset(shards, m, "master_daily_target", "rid").out
    relations = rules.merge_offset(shards, m, "master_relation", "id").out
    keys = relations.select(*U, F.col(SHARD_COLUMN).alias("_rel_shard"), F.col("id").alias("rid")).distinct()
    per_child = targets.groupBy(*U, SHARD_COLUMN, "rid").agg(F.count(F.lit(1)).alias("_n"))
    hits = per_child.join(keys, [*U, "rid"], "left").groupBy(*U, SHARD_COLUMN, "rid", "_n").agg(
        F.max((F.col("_rel_shard") == F.col(SHARD_COLUMN)).cast("int")).alias("_own"),
        F.max((F.col("_rel_shard") != F.col(SHARD_COLUMN)).cast("int")).alias("_other"),
    )
    summary = hits.groupBy(*U).agg(
        F.sum("_n").alias("children"),
        F.sum(F.when(F.col("_own") == 1, F.col("_n")).otherwise(0)).alias("matched_own"),
        F.sum(F.when(F.col("_other") == 1, F.col("_n")).otherwise(0)).alias("matched_other"),
    )
    units = m.units().select(*U)
    return units.join(summary, U, "left").select(
        *U, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("children", "matched_own", "matched_other")]
    )


# --- leaderboards, logs, fashion, accounts --------------------------------------


def merge_title_fight(spark: SparkSession, location: str) -> DataFrame:
    """Both leaderboards without bot rows (ids starting with lower-case r)."""
    shards, m = _setup(spark, location)
    return rules.merge_title_fight(shards, m).out


def title_fight_key_clashes(spark: SparkSession, location: str) -> DataFrame:
    """Leaderboard ids present on both sides before bot removal."""
    shards, m = _setup(spark, location)
    rows = m.attach(shards.table("title_fight")).where(F.col("player_id").isNotNull())
    both = rows.groupBy(*U, "player_id").agg(F.min(POSITION).alias("_a"), F.max(POSITION).alias("_b")).where("_a < _b")
    return both.select(*U, "player_id", is_bot_id("player_id").alias("is_bot"))


def merge_wealth(spark: SparkSession, location: str) -> DataFrame:
    """Both gold logs, appended unchanged."""
    shards, m = _setup(spark, location)
    return rules.append(shards, m, "wealth").out


def merge_fashion(spark: SparkSession, location: str) -> DataFrame:
    """Both fashion tables, appended unchanged."""
    shards, m = _setup(spark, location)
    return rules.merge_fashion(shards, m).out


def merge_fashion_cleaned(spark: SparkSession, location: str) -> DataFrame:
    """Both fashion tables, each shard cleaned of orphans against its own
    players before the union."""
    shards, m = _setup(spark, location)
    return rules.merge_fashion(shards, m, clean_orphans=True).out


def merge_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Both account tables, each row tagged with its source server."""
    shards, m = _setup(spark, location)
    return rules.merge_accounts(shards, m, tag=True).out


def reconcile_gold_totals(spark: SparkSession, location: str) -> DataFrame:
    """Per pair: gold and power in and out of the merge, as exact 64-bit sums."""
    shards, m = _setup(spark, location)
    wealth_in = m.attach(shards.table("wealth")).groupBy(*U).agg(F.sum(F.col("gold").cast("bigint")).alias("gold_in"))
    wealth_out = rules.append(shards, m, "wealth").out.groupBy(*U).agg(F.sum(F.col("gold").cast("bigint")).alias("gold_out"))
    tf = m.attach(shards.table("title_fight"))
    power_in = tf.where(~F.coalesce(is_bot_id("player_id"), F.lit(False))).groupBy(*U).agg(
        F.sum(F.col("power").cast("bigint")).alias("power_in")
    )
    power_out = rules.merge_title_fight(shards, m).out.groupBy(*U).agg(F.sum(F.col("power").cast("bigint")).alias("power_out"))
    out = m.units().select(*U)
    for part in (wealth_in, wealth_out, power_in, power_out):
        out = out.join(part, U, "left")
    cols = ["gold_in", "gold_out", "power_in", "power_out"]
    out = out.select(*U, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    return out.withColumn("matches", (F.col("gold_in") == F.col("gold_out")) & (F.col("power_in") == F.col("power_out")))


def clean_fashion_orphans_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Orphan fashion rows of each pair's shards (the quarantine of the
    cleaned fashion merge)."""
    shards, m = _setup(spark, location)
    split = drop_orphans(shards.table("player_fashion"), shards.table("player"), "player_id", "id")
    return m.attach(split.dropped).drop(POSITION, "_as_of")
