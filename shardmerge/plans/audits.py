"""Per-server audits and preparation jobs that run before any merge.

Every function takes ``(spark, location)`` and returns a lazy DataFrame keyed
by ``shard_id`` (or by table name). Counts are taken with partial
aggregations first, so a hot key (the system account ``'0'`` holds a tenth of
the gold log) collapses before any shuffle or join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardmerge.functions.expressions import OFFSET_STEP, is_bot_id
from shardmerge.functions.jsonarray import element_count, info_state
from shardmerge.operators.clean import drop_orphans
from shardmerge.operators.keys import rekey_sequential
from shardmerge.operators.pool import latest_rows
from shardmerge.plans.policies import assign_policies
from shardmerge.sources.tables import SHARD_COLUMN, Shards, list_shard_tables


def latest_prize_row(spark: SparkSession, location: str) -> DataFrame:
    """Each server's latest prize-pool row: greatest id read as a number."""
    return latest_rows(Shards(spark, location).table("money_tree_reward")).select(SHARD_COLUMN, "id", "pool", "info")


def id_offset_headroom(spark: SparkSession, location: str) -> DataFrame:
    """Whether each server's relation ids stay below the merge offset."""
    rel = Shards(spark, location).table("master_relation")
    out = rel.groupBy(SHARD_COLUMN).agg(
        F.max("id").alias("max_id"),
        F.count(F.when(F.col("id") >= OFFSET_STEP, 1)).alias("ids_at_or_above_offset"),
    )
    return out.withColumn("fits", F.col("ids_at_or_above_offset") == 0)


def rekey_wealth(spark: SparkSession, location: str) -> DataFrame:
    """Gold-log rows re-keyed as ``<shard>0<n>``, n dense from 1 per shard;
    the old id is kept in ``old_id``."""
    return rekey_sequential(Shards(spark, location).table("wealth")).rows


def rekey_wealth_check(spark: SparkSession, location: str) -> DataFrame:
    """Per shard: row counts before and after the re-key and whether the new
    numbers are exactly 1..N."""
    return rekey_sequential(Shards(spark, location).table("wealth")).check


CLASH_BLOCK = 100_000  # clashing ids listed by one row before they are spread out


def rekey_ambiguity_check(spark: SparkSession, location: str) -> DataFrame:
    """Re-keyed gold-log ids that two or more servers would generate.

    Nothing is renumbered: server s with N rows gets ``s 0 n`` for n = 1..N, so
    its row count says which ids it has. Two servers can only meet if the greater
    number reads ``s1 0 r``, with r not starting with 0. Then ``s1 0 r 0 n`` is
    also the first server's number ``r 0 n``, for all n of d digits from
    10^(d-1) to the least of 10^d - 1, N2 and N1 - r·10^(d+1).
    """
    counts = Shards(spark, location).table("wealth").groupBy(SHARD_COLUMN).agg(F.count(F.lit(1)).cast("decimal(38,0)").alias("n"))
    text = F.col(SHARD_COLUMN).cast("string")
    first = counts.select(text.alias("prefix"), F.col(SHARD_COLUMN).alias("s1"), F.col("n").alias("n1"))
    cuts = counts.select(F.col(SHARD_COLUMN).alias("s2"), F.col("n").alias("n2"), text.alias("t"), F.explode(F.sequence(F.lit(1), F.length(text))).alias("i"))
    cuts = cuts.where(F.expr("i > 1 AND substring(t, i, 2) rlike '0[1-9]'"))
    related = cuts.select("s2", "n2", "t", F.expr("substring(t, 1, i - 1)").alias("prefix"), F.expr("substring(t, i + 1)").cast("decimal(38,0)").alias("r")).join(first, "prefix")
    digits = related.select("*", F.explode(F.sequence(F.lit(1), F.length(F.col("n2").cast("string")))).alias("d"))
    power = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("decimal(38,0)")
    low, high = power(F.col("d") - 1), F.least(power(F.col("d")) - 1, F.col("n2"), F.col("n1") - F.col("r") * power(F.col("d") + 1))
    spans = digits.select("s1", "s2", "t", low.cast("long").alias("low"), high.cast("long").alias("high")).where("low <= high")
    blocks = spans.select("s1", "s2", "t", "high", F.explode(F.sequence("low", "high", F.lit(CLASH_BLOCK).cast("long"))).alias("at"))
    numbers = blocks.select("s1", "s2", "t", F.explode(F.sequence("at", F.least(F.col("high"), F.col("at") + CLASH_BLOCK - 1))).alias("n"))
    ids = numbers.select(F.concat("t", F.lit("0"), F.col("n").cast("string")).alias("id"), F.explode(F.array("s1", "s2")).alias("s"))
    return ids.groupBy("id").agg(
        F.countDistinct("s").cast("int").alias("shard_count"),
        F.min("s").cast("int").alias("least_shard"),
        F.max("s").cast("int").alias("greatest_shard"),
    )


def clean_fashion_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Fashion rows whose player exists in the same server (or is NULL)."""
    s = Shards(spark, location)
    return drop_orphans(s.table("player_fashion"), s.table("player"), "player_id", "id").kept


def fashion_orphans(spark: SparkSession, location: str) -> DataFrame:
    """The orphan fashion rows removed by :func:`clean_fashion_orphans`."""
    s = Shards(spark, location)
    return drop_orphans(s.table("player_fashion"), s.table("player"), "player_id", "id").dropped


# Child columns and the parent keys they refer to, inside one server.
REFERENCES = (
    ("letters_player", "player_id", "player", "id"),
    ("letters_player", "letter_id", "letters", "id"),
    ("player_fashion", "player_id", "player", "id"),
    ("master_daily_target", "rid", "master_relation", "id"),
    ("master_relation", "master_id", "player", "id"),
    ("master_relation", "apprentice_id", "player", "id"),
    ("tong", "owner_id", "player", "id"),
    ("wealth", "player_id", "player", "id"),
)


def orphan_counts(child: DataFrame, fk: str, parent: DataFrame, pk: str, reference: str) -> DataFrame:
    """Rows per shard with a non-NULL ``fk``, and those finding no parent.

    Child values are counted per (shard, value) before the join, so a value
    held by millions of rows joins as one row.
    """
    values = child.where(F.col(fk).isNotNull()).groupBy(SHARD_COLUMN, F.col(fk).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.where(F.col(pk).isNotNull()).select(SHARD_COLUMN, F.col(pk).alias("_v")).distinct().withColumn("_hit", F.lit(True))
    joined = values.join(keys, [SHARD_COLUMN, "_v"], "left")
    return joined.groupBy(SHARD_COLUMN).agg(
        F.sum("_n").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
    ).select(SHARD_COLUMN, F.lit(reference).alias("reference"), "child_rows", "orphan_rows")


def orphan_report(spark: SparkSession, location: str) -> DataFrame:
    """Per server and reference: rows with a value and rows whose value finds
    no parent row in the same server."""
    s = Shards(spark, location)
    parts = [orphan_counts(s.table(c), fk, s.table(p), pk, f"{c}.{fk}") for c, fk, p, pk in REFERENCES]
    return reduce(DataFrame.unionByName, parts)


def repeated_row_report(spark: SparkSession, location: str) -> DataFrame:
    """Exact repeated rows per server in the tables without a key."""
    s = Shards(spark, location)
    parts = []
    for name in ("letters_player", "player_fashion", "master_daily_target"):
        t = s.table(name)
        distinct = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            distinct.groupBy(SHARD_COLUMN)
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(SHARD_COLUMN, F.lit(name).alias("table_name"), "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))
        )
    return reduce(DataFrame.unionByName, parts)


def inbox_fanout_by_letter(spark: SparkSession, location: str) -> DataFrame:
    """Inbox rows and distinct real recipients of every letter per server."""
    inbox = Shards(spark, location).table("letters_player")
    recipient = F.when(F.col("player_id") != "", F.col("player_id"))
    return inbox.groupBy(SHARD_COLUMN, "letter_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(recipient).alias("recipients")
    )


def prize_info_validation(spark: SparkSession, location: str) -> DataFrame:
    """Every prize-pool row's entry list classified as 'null', 'blank',
    'array' or 'invalid', with the array's element count."""
    t = Shards(spark, location).table("money_tree_reward")
    return t.select(SHARD_COLUMN, "id", info_state("info").alias("info_state"), element_count("info").alias("elements"))


def invalid_prize_info(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine of the prize-pool rows whose entry list is invalid JSON."""
    t = Shards(spark, location).table("money_tree_reward")
    return t.where(info_state("info") == "invalid")


def cleaning_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Rows the merge's cleaning rules remove, tagged with table and reason:
    blank inbox recipients, bot leaderboard rows and orphan fashion rows.
    Each row is kept whole as JSON text in ``row``."""
    s = Shards(spark, location)
    inbox = s.table("letters_player")
    titles = s.table("title_fight")
    orphans = fashion_orphans(spark, location)

    def tagged(df, table, reason):
        return df.select(
            SHARD_COLUMN, F.lit(table).alias("table_name"), F.lit(reason).alias("reason"), F.to_json(F.struct(*df.columns)).alias("row")
        )

    return reduce(
        DataFrame.unionByName,
        [
            tagged(inbox.where(F.col("player_id") == ""), "letters_player", "blank_key"),
            tagged(titles.where(is_bot_id("player_id")), "title_fight", "bot_id"),
            tagged(orphans, "player_fashion", "orphan"),
        ],
    )


def cleaning_profile(spark: SparkSession, location: str) -> DataFrame:
    """Rows per server, table and reason that cleaning would remove."""
    q = cleaning_quarantine(spark, location)
    return q.groupBy(SHARD_COLUMN, "table_name", "reason").agg(F.count(F.lit(1)).alias("row_count"))


def stale_server_players(spark: SparkSession, location: str) -> DataFrame:
    """Players whose server number differs from the server storing them."""
    p = Shards(spark, location).table("player")
    return p.where(F.col("server_id") != F.col(SHARD_COLUMN)).select(SHARD_COLUMN, "id", "name", "server_id")


def owner_name_drift(spark: SparkSession, location: str) -> DataFrame:
    """Guilds whose stored owner name differs from the owner's current name."""
    s = Shards(spark, location)
    players = s.table("player").select(SHARD_COLUMN, F.col("id").alias("owner_id"), F.col("name").alias("player_name")).distinct()
    joined = s.table("tong").join(players, [SHARD_COLUMN, "owner_id"])
    drift = F.col("owner_name").isNotNull() & (F.col("player_name").isNull() | (F.col("owner_name") != F.col("player_name")))
    return joined.where(drift).select(SHARD_COLUMN, "id", "owner_id", "owner_name", "player_name")


def scan_shards(spark: SparkSession, location: str) -> DataFrame:
    """Discover the shard tables at ``location`` and count every table's rows
    per server, 0 where a server has none."""
    s = Shards(spark, location)
    tables = list_shard_tables(spark, location)
    counts = reduce(
        DataFrame.unionByName,
        [s.table(t).groupBy(SHARD_COLUMN).agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(t)) for t in tables],
    )
    servers = counts.select(SHARD_COLUMN).distinct()
    grid = servers.select(SHARD_COLUMN, F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"))
    return grid.join(counts, [SHARD_COLUMN, "table_name"], "left").select(
        SHARD_COLUMN, "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def table_policy_map(spark: SparkSession, location: str) -> DataFrame:
    """The merge policy each shard table at ``location`` receives under the
    preset rule list."""
    tables = list_shard_tables(spark, location)
    names = spark.createDataFrame([(t,) for t in tables], "table_name string")
    return assign_policies(names)
