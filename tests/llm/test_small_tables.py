"""Steps with many shuffle partitions save their small tables in few files."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shardmerge.llm.jaccard_join import Similarity, near_copy_classes
from shardmerge.llm.mixing import standard_mix
from shardmerge.llm.quality_rules import judge_quality

PARTITIONS = 40


@pytest.fixture
def many_partitions(spark):
    """Shuffles with more partitions than rows call for, as on a large cluster."""
    held = {"spark.sql.shuffle.partitions": str(PARTITIONS), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in held}
    for k, v in held.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.fixture
def docs(spark):
    """Texts made up for the test: groups of five that differ in one word."""
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(60)), lambda k: F.concat(F.lit("w"), k * (F.col("id") / 5).cast("int") % 997)), F.col("id"))
    return spark.range(0, 300, 1, 2).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"), (F.col("id") % 2).cast("string").alias("source"))


def _saved_tables(spark) -> dict[str, int]:
    """Number of files of each checkpoint so far."""
    root = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    return {str(p): sum(f.startswith("part-") for f in os.listdir(p)) for p in root.glob("rdd-*")}


@pytest.mark.parametrize("step", [judge_quality, lambda docs: near_copy_classes(docs, Similarity(width=5, percent=80))])
def test_small_tables_are_saved_in_few_files(spark, docs, many_partitions, step):
    before = _saved_tables(spark)
    assert step(docs).count() == 300
    files = [n for p, n in _saved_tables(spark).items() if p not in before]
    assert files and max(files) <= spark.sparkContext.defaultParallelism < PARTITIONS


def test_mixing_weights_reach_the_tasks_without_python_workers(docs):
    assert "ExistingRDD" not in standard_mix(docs)._jdf.queryExecution().executedPlan().toString()
