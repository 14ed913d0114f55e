"""Group merges: all servers that end up in one root server, merged in one
pass. Shard k of a group (root first, then ascending server number) has its
ids moved by k × 20,000,000, names are suffixed under the many-server rules
and prize pools are folded in group order.

Every function takes ``(spark, location)`` and returns a lazy DataFrame whose
first column is ``root_server``.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardmerge.functions.expressions import OFFSET_STEP, server_suffix
from shardmerge.operators.clean import drop_bots
from shardmerge.operators.collisions import colliding_values, first_positions, mark_members
from shardmerge.operators.keys import offset_by_position
from shardmerge.operators.ordering import BEFORE, totals_before
from shardmerge.operators.pool import fold_pools, latest_rows
from shardmerge.plans import rules
from shardmerge.plans.topology import GROUP_UNIT, POSITION, Membership, MergePlan, checked_broadcast, followed, load_plan, reachable
from shardmerge.session import default_output
from shardmerge.sources.sinks import write_table
from shardmerge.sources.tables import SHARD_COLUMN, Shards

G = list(GROUP_UNIT)

# Relative standard deviation asked of the HyperLogLog++ distinct counts.
APPROX_RSD = 0.01


def _setup(spark: SparkSession, location: str, include_unplanned: bool = True) -> tuple[Shards, Membership]:
    return Shards(spark, location), load_plan(spark, location).groups(include_unplanned)


def resolve_merge_targets(spark: SparkSession, location: str) -> DataFrame:
    """For every server in the plan, the root it finally ends up in and the
    number of links followed; a cyclic plan is rejected."""
    return load_plan(spark, location).targets()


def group_player_names(spark: SparkSession, location: str) -> DataFrame:
    """Final player names under the many-server rule: a player of shard k > 0
    whose server_id is that shard and whose name occurs more than once among
    the original names of shards 0..k gets ``name_<shard>``."""
    shards, m = _setup(spark, location, include_unplanned=False)
    return rules.merge_players(shards, m).out.select(*G, SHARD_COLUMN, "id", "name", "server_id")


def rebuild_power_ranking(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Rank every merged server's players by power, as a merge empties the rankings.

    ``new_rank`` counts the players of the whole group with more power, and
    ``old_rank`` those of the player's own server; equal powers share a rank. Bots
    are left out. Ranks are computed on the distinct powers, so no task sorts a
    whole group. The ranking is written to ``target``, one folder per merged
    server, and read back.
    """
    shards, m = _setup(spark, location, include_unplanned=False)
    rows = drop_bots(m.attach(shards.table("title_fight"))).kept.select(*G, SHARD_COLUMN, "player_id", "power")

    def ranks(groups: list[str], name: str) -> DataFrame:
        powers = rows.groupBy(*groups, "power").agg(F.count(F.lit(1)).alias("_players"))
        placed = totals_before(powers, groups, [F.desc("power")], F.col("_players"))
        return placed.select(*groups, "power", (F.col(BEFORE) + 1).cast("int").alias(name))

    names = group_player_names(spark, location).select(SHARD_COLUMN, F.col("id").alias("player_id"), "name").dropDuplicates([SHARD_COLUMN, "player_id"])
    ranked = rows.join(ranks(G, "new_rank"), [*G, "power"], "left").join(ranks([SHARD_COLUMN], "old_rank"), [SHARD_COLUMN, "power"], "left")
    result = ranked.join(names, [SHARD_COLUMN, "player_id"], "left").select(*G, SHARD_COLUMN, "player_id", "name", "power", "old_rank", "new_rank")
    target = f"{target or default_output(spark, location, 'power-ranking')}/{uuid.uuid4().hex}"
    return write_table(spark, result.hint("rebalance", *G), target, partition_by=G)


def group_guild_names(spark: SparkSession, location: str) -> DataFrame:
    """Final guild names (suffixed once when the name is in two or more
    shards) and owner names (suffixed when an earlier shard uses them)."""
    shards, m = _setup(spark, location, include_unplanned=False)
    return rules.merge_guilds(shards, m).out.select(*G, SHARD_COLUMN, "id", "name", "owner_id", "owner_name")


def group_prize_pool_fold(spark: SparkSession, location: str) -> DataFrame:
    """The root's latest prize-pool row after folding every shard's latest
    pool in group order."""
    shards, m = _setup(spark, location)
    fold = fold_pools(latest_rows(shards.table("money_tree_reward")), m)
    return fold.folded.select(*G, "id", "pool", "info")


def group_prize_pool_skips(spark: SparkSession, location: str) -> DataFrame:
    """Shards left out of the group fold, with the reason."""
    shards, m = _setup(spark, location)
    return fold_pools(latest_rows(shards.table("money_tree_reward")), m).skipped


def group_relation_id_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Relation ids that still clash after shard k moves by k × 20,000,000."""
    shards, m = _setup(spark, location)
    moved = offset_by_position(m.attach(shards.table("master_relation")), "id", OFFSET_STEP)
    return (
        moved.groupBy(*G, "id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(SHARD_COLUMN).cast("int").alias("least_shard"),
            F.max(SHARD_COLUMN).cast("int").alias("greatest_shard"),
        )
        .where(F.col("row_count") >= 2)
    )


def group_key_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Player, guild, gold-log and account keys held by two or more rows when
    all of a group's shards are appended unchanged."""
    shards, m = _setup(spark, location)
    keys = reduce(
        DataFrame.unionByName,
        [
            m.attach(shards.table(t)).where(F.col(k).isNotNull()).select(
                *G, F.lit(t).alias("table_name"), F.col(k).cast("string").alias("key_value"), SHARD_COLUMN
            )
            for t, k in (("player", "id"), ("tong", "id"), ("wealth", "id"), ("account", "username"))
        ],
    )
    return (
        keys.groupBy(*G, "table_name", "key_value")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(SHARD_COLUMN).cast("int").alias("least_shard"),
            F.max(SHARD_COLUMN).cast("int").alias("greatest_shard"),
        )
        .where(F.col("row_count") >= 2)
    )


def approx_distinct_names_by_group(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct non-NULL player names per group (HyperLogLog++,
    within a few percent), with the group's exact shard count."""
    shards, m = _setup(spark, location)
    players = shards.table("player")
    members = m.covering(players).groupBy(*G).agg(F.count(F.lit(1)).cast("int").alias("shards"))
    names = m.attach(players).groupBy(*G).agg(F.approx_count_distinct("name", APPROX_RSD).cast("double").alias("distinct_names"))
    return members.join(names, G, "left").select(*G, "shards", F.coalesce("distinct_names", F.lit(0.0)).alias("distinct_names"))


def approx_active_players_by_group(spark: SparkSession, location: str) -> DataFrame:
    """Exact gold-log rows and estimated distinct player ids per group."""
    shards, m = _setup(spark, location)
    log = shards.table("wealth")
    active = m.attach(log).groupBy(*G).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("player_id", APPROX_RSD).cast("double").alias("active_players"),
    )
    groups = m.covering(log).select(*G).distinct()
    return groups.join(active, G, "left").select(*G, F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("active_players", F.lit(0.0)).alias("active_players"))


def merge_plan_validation(spark: SparkSession, location: str) -> DataFrame:
    """Plan rows with a problem, first match winning: 'same_server',
    'unknown_server' (a server without player rows), 'cycle' (following links
    from the secondary comes back to it) or 'duplicate_secondary'."""
    mp = load_plan(spark, location)
    plan = mp.plan
    known = Shards(spark, location).table("player").select(F.col(SHARD_COLUMN).cast("bigint").alias("_s")).distinct()
    links = plan.select(F.col("secondary_server").alias("server"), F.col("primary_server").cast("bigint").alias("cur"))
    if links.groupBy("server").count().where("count > 1").isEmpty():
        on_cycle = followed(links).where("looping").select("cur").distinct()
    else:  # a server with several links can lie on several ways, so all of them are followed
        on_cycle = reachable(links).where("server = cur").select("cur")
    walk = on_cycle.select(F.col("cur").alias("secondary_server"), F.lit(True).alias("_cycle"))
    dup = plan.groupBy("secondary_server").agg((F.count(F.lit(1)) > 1).alias("_dup"))
    k1 = known.select(F.col("_s").alias("secondary_server"), F.lit(True).alias("_sec_known"))
    k2 = known.select(F.col("_s").cast("int").alias("primary_server"), F.lit(True).alias("_pri_known"))
    checked = (
        plan.join(k1, "secondary_server", "left")
        .join(k2, "primary_server", "left")
        .join(walk, "secondary_server", "left")
        .join(dup, "secondary_server", "left")
    )
    problem = (
        F.when(F.col("secondary_server") == F.col("primary_server"), F.lit("same_server"))
        .when(F.col("_sec_known").isNull() | F.col("_pri_known").isNull(), F.lit("unknown_server"))
        .when(F.coalesce(F.col("_cycle"), F.lit(False)), F.lit("cycle"))
        .when(F.col("_dup"), F.lit("duplicate_secondary"))
    )
    return checked.select("secondary_server", "primary_server", problem.alias("problem")).where(F.col("problem").isNotNull())


def staged_guild_names(spark: SparkSession, location: str) -> DataFrame:
    """Guild names after merging stage by stage, each stage rerunning the pair
    rule on the previous stage's result, as operators did by hand.

    Names and owner names can pick up one suffix per stage (``Red_1_1``);
    compare with :func:`group_guild_names`, which suffixes each guild once.
    Columns: ``root_server`` (where the guild ends up), ``shard_id``, ``id``,
    ``name``, ``owner_id``, ``owner_name`` and ``suffixes`` (how many times the
    name was suffixed).
    """
    mp: MergePlan = load_plan(spark, location)
    plan = mp.plan
    # Servers that join the same primary in one stage are merged one after another.
    turn = F.row_number().over(Window.partitionBy("stage", "primary_server").orderBy("secondary_server"))
    plan = plan.withColumn("_turn", turn)
    steps = [tuple(r) for r in plan.select("stage", "_turn").distinct().orderBy("stage", "_turn").collect()]
    tong = Shards(spark, location).table("tong")
    rows = tong.select("*", F.col(SHARD_COLUMN).alias("_server"), F.lit(0).alias("suffixes"))
    unit = ["primary_server", "secondary_server"]
    for stage, turn in steps:
        pairs = plan.where((F.col("stage") == stage) & (F.col("_turn") == turn))
        sides = pairs.select(*unit, F.col("primary_server").alias("_server"), F.lit(0).alias(POSITION)).unionByName(
            pairs.select(*unit, F.col("secondary_server").cast("int").alias("_server"), F.lit(1).alias(POSITION))
        )
        tagged = rows.join(checked_broadcast(sides, 2 * mp.rows), "_server", "left")
        in_pair = tagged.where(F.col(POSITION).isNotNull())
        collide = colliding_values(in_pair, unit, "name")
        owners = first_positions(in_pair, unit, "owner_name")
        marked = mark_members(tagged, collide, [*unit, "name"], "_hit").join(owners, [*unit, "owner_name"], "left")
        owner_hit = F.col("owner_name").isNotNull() & (F.col(POSITION) > F.col("_first"))
        rows = marked.select(
            *[c for c in tong.columns if c not in ("name", "owner_name")],
            F.when(F.col("_hit"), server_suffix("name", "_server")).otherwise(F.col("name")).alias("name"),
            F.when(owner_hit, server_suffix("owner_name", "_server")).otherwise(F.col("owner_name")).alias("owner_name"),
            F.coalesce(F.col("primary_server"), F.col("_server")).alias("_server"),
            (F.col("suffixes") + F.col("_hit").cast("int")).alias("suffixes"),
        ).checkpoint(eager=True)  # the next step reads these rows several times
    return rows.select(
        F.col("_server").cast("int").alias("root_server"), SHARD_COLUMN, "id", "name", "owner_id", "owner_name", "suffixes"
    )
