"""Merge plan topology: which servers merge together, and in which role.

A *merge unit* is the set of shards whose tables are combined into one
database:

* a **pair** is one merge_plan row, A = ``primary_server`` at position 0 and
  B = ``secondary_server`` at position 1, computed alone from the inputs;
* a **group** is a root server (a primary that is no secondary) together with
  every server that reaches it by following secondary-to-primary links,
  ordered root first, then by ascending server number.

Every operator works per unit: the unit columns are attached to the shard
rows by one join with the (small, size-checked) membership table, and every
later aggregation or join includes them in its key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardmerge.sources.tables import SHARD_COLUMN

PAIR_UNIT = ("primary_server", "secondary_server")
GROUP_UNIT = ("root_server",)

POSITION = "_position"
AS_OF = "_as_of"

# Largest membership table broadcast to the executors; above it the join
# falls back to a shuffle (and adaptive execution may still broadcast it).
BROADCAST_MAX_ROWS = 200_000


def checked_broadcast(df: DataFrame, row_count: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only when its measured row count is within ``max_rows``."""
    return F.broadcast(df) if row_count <= max_rows else df


@dataclass
class Membership:
    """Shards of each merge unit.

    ``df`` has the unit columns, ``shard_id``, ``_position`` and ``_as_of``
    (the run clock of the merge). ``include_unplanned`` makes shards that no
    plan row names their own one-shard unit.
    """

    df: DataFrame
    unit: tuple
    rows: int
    include_unplanned: bool = False
    _shard_ids: list | None = None

    def shard_ids(self) -> list | None:
        """The shards named by the membership, read once when the table is
        within the broadcast bound (it has one row per planned shard); None
        above the bound."""
        if self.rows > BROADCAST_MAX_ROWS:
            return None
        if self._shard_ids is None:
            self._shard_ids = sorted(r[0] for r in self.df.select(SHARD_COLUMN).distinct().collect() if r[0] is not None)
        return self._shard_ids

    def attach(self, table: DataFrame) -> DataFrame:
        """Rows of ``table`` tagged with their unit and position (an inner join
        for pairs: a shard in two pairs appears once per pair).

        For pairs the planned shards are also given to the scan as a literal
        ``shard_id IN (...)`` filter, so Parquet skips the partitions and row
        groups of servers no pair uses before any row is read.
        """
        members = checked_broadcast(self.df, self.rows)
        cols = [c for c in table.columns]
        if not self.include_unplanned:
            ids = self.shard_ids()
            if ids is not None:
                table = table.where(F.col(SHARD_COLUMN).isin(ids))
            joined = table.join(members, SHARD_COLUMN, "inner")
            return joined.select(*self.unit, *cols, POSITION, AS_OF)
        joined = table.join(members, SHARD_COLUMN, "left")
        root = self.unit[0]
        return joined.select(
            F.coalesce(F.col(root), F.col(SHARD_COLUMN)).alias(root),
            *cols,
            F.coalesce(F.col(POSITION), F.lit(0)).alias(POSITION),
            F.col(AS_OF),
        )

    def units(self) -> DataFrame:
        """One row per planned unit with its run clock."""
        return self.df.groupBy(*self.unit).agg(F.max(AS_OF).alias(AS_OF))

    def covering(self, shards: DataFrame) -> DataFrame:
        """Membership rows plus, when unplanned shards form their own unit, one
        position-0 row for each shard of ``shards`` that no plan row names."""
        if not self.include_unplanned:
            return self.df
        root = self.unit[0]
        extra = shards.select(SHARD_COLUMN).distinct().join(self.df.select(SHARD_COLUMN), SHARD_COLUMN, "left_anti")
        return self.df.unionByName(
            extra.select(
                F.col(SHARD_COLUMN).alias(root),
                SHARD_COLUMN,
                F.lit(0).alias(POSITION),
                F.lit(None).cast("timestamp_ntz").alias(AS_OF),
            )
        )


def reachable(links: DataFrame) -> DataFrame:
    """Every (``server``, ``cur``) that links lead to, with the least ``hops``.

    Each round joins the paths found so far with themselves, which doubles
    their length, so a chain of n links takes about log2(n) rounds.
    """
    from shardmerge.session import shared_dir

    shared_dir(links.sparkSession)
    paths = links.select("server", "cur", F.lit(1).alias("hops")).distinct().checkpoint(eager=True)
    count = paths.count()
    while True:
        onward = paths.select(F.col("server").alias("cur"), F.col("cur").alias("_to"), F.col("hops").alias("_more"))
        longer = paths.join(onward, "cur").select("server", F.col("_to").alias("cur"), (F.col("hops") + F.col("_more")).alias("hops"))
        paths = paths.unionByName(longer).groupBy("server", "cur").agg(F.min("hops").alias("hops")).checkpoint(eager=True)
        if (found := paths.count()) == count:
            return paths
        count = found


def followed(links: DataFrame) -> DataFrame:
    """Where each ``server`` ends when links are followed: ``cur``, ``hops`` and ``looping``.

    A server may have one link. Only one row per server is kept: each round joins
    the rows with themselves, so every pointer jumps as far again as it has come,
    and a chain of n links takes about log2(n) rounds. Pointers that still move
    after that go round a cycle, and then every server of the cycle is the ``cur``
    of some row.
    """
    from shardmerge.session import shared_dir

    shared_dir(links.sparkSession)
    rows = links.select("server", "cur", F.lit(1).cast("long").alias("hops"), F.lit(True).alias("looping")).checkpoint()
    for _ in range(rows.count().bit_length() + 1):
        onward = rows.select(F.col("server").alias("cur"), F.col("cur").alias("_to"), F.col("hops").alias("_more"))
        moved = rows.join(onward, "cur", "left")
        rows = moved.select("server", F.coalesce("_to", "cur").alias("cur"), (F.col("hops") + F.coalesce("_more", F.lit(0))).alias("hops"), F.col("_to").isNotNull().alias("looping")).checkpoint()
        if rows.where("looping").isEmpty():
            break
    return rows


class MergePlan:
    """The merge_plan table and the units derived from it."""

    def __init__(self, plan: DataFrame):
        self.plan = plan.select(
            F.col("secondary_server").cast("bigint").alias("secondary_server"),
            F.col("primary_server").cast("int").alias("primary_server"),
            F.col("stage").cast("int").alias("stage"),
            F.col("planned_at").cast("timestamp_ntz").alias("planned_at"),
        )
        self._rows = None

    @property
    def rows(self) -> int:
        """Row count of the plan, measured once; it bounds every membership table."""
        if self._rows is None:
            self._rows = self.plan.count()
        return self._rows

    def pairs(self) -> Membership:
        """Pair membership: A at position 0, B at position 1."""
        p = self.plan
        a = p.select(*PAIR_UNIT, F.col("primary_server").alias(SHARD_COLUMN), F.lit(0).alias(POSITION), F.col("planned_at").alias(AS_OF))
        b = p.select(*PAIR_UNIT, F.col("secondary_server").cast("int").alias(SHARD_COLUMN), F.lit(1).alias(POSITION), F.col("planned_at").alias(AS_OF))
        return Membership(a.unionByName(b), PAIR_UNIT, 2 * self.rows)

    def targets(self) -> DataFrame:
        """Every server named in the plan with the root it finally ends up in.

        Columns ``server``, ``root_server``, ``hops``. A server from which no
        root can be reached lies on or before a cycle; the plan is rejected
        when the result is evaluated.
        """
        links = self.plan.groupBy(F.col("secondary_server").cast("int").alias("server")).agg(F.min("primary_server").alias("cur"), F.max("primary_server").alias("_last"))
        ends = followed(links).join(links.select("server", (F.col("cur") != F.col("_last")).alias("_twice")), "server")
        roots = self.plan.select(F.col("primary_server").alias("server")).distinct().join(links, "server", "left_anti")
        roots = roots.select("server", F.col("server").alias("cur"), F.lit(0).cast("long").alias("hops"), F.lit(False).alias("looping"), F.lit(False).alias("_twice"))
        fault = lambda text: F.raise_error(F.concat(F.lit(text), F.col("server").cast("string")))
        root = F.when(F.col("_twice"), fault("merge plan merges server away twice: ")).when(F.col("looping"), fault("merge plan has a cycle through server "))
        return ends.unionByName(roots).select("server", root.otherwise(F.col("cur")).cast("int").alias("root_server"), F.col("hops").cast("int").alias("hops"))

    def groups(self, include_unplanned: bool = True) -> Membership:
        """Group membership: root at position 0, then ascending server number.

        A group's run clock is the latest ``planned_at`` among its plan rows.
        """
        targets = self.targets()
        clock = (
            targets.join(self.plan.select(F.col("secondary_server").cast("int").alias("server"), "planned_at"), "server")
            .groupBy("root_server")
            .agg(F.max("planned_at").alias(AS_OF))
        )
        order = Window.partitionBy("root_server").orderBy(F.col("server") != F.col("root_server"), F.col("server"))
        members = (
            targets.withColumn(POSITION, F.row_number().over(order) - 1)
            .join(clock, "root_server", "left")
            .select("root_server", F.col("server").alias(SHARD_COLUMN), POSITION, AS_OF)
        )
        # One row per server: materialise it once in the shared checkpoint
        # folder so the recursive walk is not repeated by every join using it.
        from shardmerge.session import shared_dir

        shared_dir(self.plan.sparkSession)
        return Membership(members.checkpoint(eager=True), GROUP_UNIT, 2 * self.rows + 1, include_unplanned=include_unplanned)


def load_plan(spark: SparkSession, location: str) -> MergePlan:
    from shardmerge.sources.tables import read_table

    return MergePlan(read_table(spark, location, "merge_plan"))
