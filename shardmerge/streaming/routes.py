"""Structured Streaming jobs for servers that keep running until the cut-over.

Rows of still-running servers are routed, as they arrive, into the merged
table of the root server they will end up in. The merge plan is a static
table joined to the stream (a broadcast of one row per server). File sinks
with a checkpoint give exactly-once output: after a stop and restart the
stream resumes from its last committed batch, so no row is lost or repeated.

Each job runs the stream until all available input is processed (an
``availableNow`` trigger) and returns the sink's contents as a batch
DataFrame; the same function, run again after new files arrive, picks up only
the new files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardmerge.plans.topology import load_plan
from shardmerge.session import shared_dir, stream_output
from shardmerge.sources.tables import SHARD_COLUMN, path_exists, stream_table


def _routing(spark: SparkSession, location: str) -> DataFrame:
    """Static shard → root table, materialised in the shared folder so every
    micro-batch joins the same small table without re-resolving the plan."""
    shared_dir(spark)
    members = load_plan(spark, location).groups().df.select("root_server", SHARD_COLUMN)
    return F.broadcast(members.checkpoint(eager=True))


def _route(stream: DataFrame, routing: DataFrame) -> DataFrame:
    routed = stream.join(routing, SHARD_COLUMN, "left")
    return routed.select(F.coalesce(F.col("root_server"), F.col(SHARD_COLUMN)).cast("int").alias("root_server"), *stream.columns)


def _run_to_sink(spark: SparkSession, routed: DataFrame, target: str, query_name: str) -> DataFrame:
    """Route what has arrived and return the whole table, empty if nothing ever has."""
    query = (
        routed.writeStream.format("parquet")
        .option("checkpointLocation", f"{target}/_checkpoint")
        .partitionBy("root_server")
        .queryName(query_name)
        .trigger(availableNow=True)
        .start(f"{target}/table")
    )
    query.awaitTermination()
    if not path_exists(spark, f"{target}/table"):
        return spark.createDataFrame([], routed.schema)
    return spark.read.schema(routed.schema).parquet(f"{target}/table").select(*routed.columns)


def stream_wealth_to_root(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Route every gold-log row, unchanged and not re-keyed, to its root's
    merged log; late and out-of-order rows are kept."""
    target = target or stream_output(spark, location, "stream-wealth-to-root")
    stream = stream_table(spark, location, "wealth")
    return _run_to_sink(spark, _route(stream, _routing(spark, location)), target, "wealth_to_root")


def stream_inbox_to_root(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Route inbox rows to their root's merged inbox, dropping blank ('')
    recipients; NULL recipients and repeated rows stay."""
    target = target or stream_output(spark, location, "stream-inbox-to-root")
    stream = stream_table(spark, location, "letters_player")
    kept = stream.where(F.col("player_id").isNull() | (F.col("player_id") != ""))
    return _run_to_sink(spark, _route(kept, _routing(spark, location)), target, "inbox_to_root")


def stream_wealth_id_conflicts(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Keep, as gold-log rows stream in, the ids held by two or more shards of
    one merge group.

    The running aggregation keeps one state entry per (root, id) in the
    checkpointed state store; each micro-batch writes the entries it changed
    that now clash to its own folder ``target/updates/batch=<n>/attempt=<id>``.
    A batch replayed after a restart writes the same rows again under a new
    attempt, and nothing is ever deleted; the current answer is the latest
    batch's update per key, so repeats of a batch do not change it.
    """
    target = target or stream_output(spark, location, "stream-wealth-id-conflicts")
    stream = stream_table(spark, location, "wealth")
    routed = _route(stream.select(SHARD_COLUMN, "id"), _routing(spark, location))
    counts = routed.groupBy("root_server", "id").agg(
        F.collect_set(SHARD_COLUMN).alias("_shards"), F.count(F.lit(1)).alias("row_count")
    )
    updates = f"{target}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        clashing = batch.where(F.size("_shards") >= 2).select(
            "root_server", "id", F.size("_shards").cast("int").alias("shard_count"), "row_count"
        )
        clashing.write.mode("errorifexists").parquet(f"{updates}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    # the state holds every id ever seen, so it is kept on disk and not in the executors' heap
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{target}/_checkpoint")
        .foreachBatch(write_batch)
        .queryName("wealth_id_conflicts")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not path_exists(spark, updates):
        return spark.createDataFrame([], "root_server int, id string, shard_count int, row_count bigint")
    history = spark.read.parquet(updates)
    latest = history.groupBy("root_server", "id").agg(F.max_by(F.struct("shard_count", "row_count"), "batch").alias("_s"))
    return latest.select("root_server", "id", "_s.shard_count", "_s.row_count")
