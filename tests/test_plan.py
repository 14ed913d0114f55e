"""Merge plan resolution and validation."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from shardmerge.plans import groups
from tests.fixtures import build_location


def _players(*shards):
    return {"player": [{"shard_id": s, "id": f"{s}x", "name": "n", "server_id": s} for s in shards]}


def test_roots_and_hops(spark, scratch):
    loc = build_location(spark, scratch, _players(1, 2, 3, 4), plan=((3, 1), (4, 2), (2, 1)))
    got = sorted(tuple(r) for r in groups.resolve_merge_targets(spark, loc).collect())
    assert got == [(1, 1, 0), (2, 1, 1), (3, 1, 1), (4, 1, 2)]
    assert groups.merge_plan_validation(spark, loc).count() == 0


def test_cycle_rejected(spark, scratch):
    loc = build_location(spark, scratch, _players(1, 2, 3), plan=((1, 2), (2, 1), (3, 1)))
    with pytest.raises(PySparkException, match="cycle through server"):
        groups.resolve_merge_targets(spark, loc).collect()
    problems = sorted(tuple(r) for r in groups.merge_plan_validation(spark, loc).collect())
    assert problems == [(1, 2, "cycle"), (2, 1, "cycle")]


def test_validation_order(spark, scratch):
    loc = build_location(spark, scratch, _players(1, 2, 3), plan=((2, 2), (9, 1), (3, 1), (3, 2)))
    problems = sorted(tuple(r) for r in groups.merge_plan_validation(spark, loc).collect())
    assert problems == [(2, 2, "same_server"), (3, 1, "duplicate_secondary"), (3, 2, "duplicate_secondary"), (9, 1, "unknown_server")]
