"""Table discovery and stacking of per-server tables."""

from __future__ import annotations

import pytest

from shardmerge.sources.tables import list_shard_tables, stack_shards


def test_stack_matches_by_name(spark):
    a = spark.createDataFrame([("1", "Ann")], "id string, name string")
    b = spark.createDataFrame([("Bo", "2")], "name string, id string")
    rows = sorted(tuple(r) for r in stack_shards({1: a, 3: b}).collect())
    assert rows == [(1, "1", "Ann"), (3, "2", "Bo")]


def test_stack_rejects_missing_and_mismatched(spark):
    a = spark.createDataFrame([("1", "Ann")], "id string, name string")
    missing = spark.createDataFrame([("2",)], "id string")
    typed = spark.createDataFrame([(2, "Bo")], "id int, name string")
    with pytest.raises(ValueError, match="missing"):
        stack_shards({1: a, 3: missing})
    with pytest.raises(ValueError, match="type differs"):
        stack_shards({1: a, 3: typed})


def test_discovers_shard_tables(spark, small_dir):
    tables = list_shard_tables(spark, small_dir)
    assert "player" in tables and "wealth" in tables
    assert "customer" not in tables and "merge_plan" not in tables
