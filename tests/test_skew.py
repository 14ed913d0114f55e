"""A name held by a third of all rows: the join back to the duplicate flags
is split by adaptive execution, and the result stays exact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shardmerge.operators.collisions import suffix_repeated_names
from shardmerge.plans.topology import MergePlan
from tests.fixtures import frame

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


def test_hot_name_is_split_and_exact(spark):
    n = 30000
    base = spark.range(n).select(
        F.when(F.col("id") % 2 == 0, F.lit(3)).otherwise(F.lit(1)).cast("int").alias("shard_id"),
        F.concat(F.lit("p"), F.col("id").cast("string")).alias("id"),
        # A third of all players share the name "Hot"; the rest are unique.
        F.when(F.col("id") % 3 == 0, F.lit("Hot")).otherwise(F.concat(F.lit("n"), F.col("id").cast("string"))).alias("name"),
    )
    players = base.withColumn("server_id", F.col("shard_id"))
    plan = MergePlan(frame(spark, "merge_plan", [{"secondary_server": 3, "primary_server": 1, "planned_at": dt.datetime(2024, 1, 1)}]))
    m = plan.pairs()
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        out = suffix_repeated_names(m.attach(players), m.unit)
        selected = out.select("id", "name", "_renamed")
        rows = selected.collect()
        hot_in_b = players.where("name = 'Hot' AND shard_id = 3").count()
        assert len(rows) == n
        assert sum(r["_renamed"] for r in rows) == hot_in_b
        assert all(r["name"] == "Hot_3" for r in rows if r["_renamed"])
        final_plan = selected._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in final_plan
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
