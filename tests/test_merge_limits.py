"""Merges of further tables, long plans and unusual names and numbers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shardmerge.functions.expressions import leading_integer, loose_name_key
from shardmerge.functions.jsonarray import info_state
from shardmerge.plans import database, groups
from shardmerge.plans.reports import KEYS_A_TASK, merged_key_conflicts
from shardmerge.plans.topology import MergePlan
from tests.fixtures import build_location


def _players(*shards):
    return {"player": [{"shard_id": s, "id": f"{s}x", "name": "n", "server_id": s} for s in shards]}


def test_every_table_found_is_merged_by_its_rule(spark, scratch):
    loc = build_location(spark, scratch, _players(1, 2), plan=((2, 1),))
    rows = [(1, ""), (1, "a"), (2, ""), (2, "b")]
    for name in ("guaji", "letters_last_check", "level_rank", "sequence", "pet"):
        spark.createDataFrame(rows, "shard_id int, player_id string").write.parquet(f"{loc}/{name}.parquet")
    run = database.run_merge(spark, loc, f"{scratch}-merged", tables=["guaji", "letters_last_check", "level_rank", "sequence", "pet", "player"])
    out = {r["table_name"]: r["rows_out"] for r in run.report.collect()}
    assert out == {"guaji": 3, "letters_last_check": 2, "level_rank": 0, "sequence": 2, "pet": 4, "player": 2}


def test_long_plan_with_a_cycle(spark, scratch):
    chain = [(k + 1, k) for k in range(3, 60)]
    loc = build_location(spark, scratch, _players(*range(1, 62)), plan=((1, 2), (2, 1), (3, 1), *chain))
    assert sorted(tuple(r) for r in groups.merge_plan_validation(spark, loc).collect()) == [(1, 2, "cycle"), (2, 1, "cycle")]


def test_long_chain_resolves(spark, scratch):
    loc = build_location(spark, scratch, _players(1), plan=tuple((k + 1, k) for k in range(1, 300)))
    got = {r["server"]: (r["root_server"], r["hops"]) for r in groups.resolve_merge_targets(spark, loc).collect()}
    assert got == {k: (1, k - 1) for k in range(1, 301)}


def test_a_chain_of_100_000_servers_keeps_one_row_each(spark):
    plan = spark.range(1, 100_000).selectExpr("id + 1 AS secondary_server", "id AS primary_server", "1 AS stage", "timestamp_ntz'2024-01-01' AS planned_at")
    assert tuple(MergePlan(plan).targets().agg(F.max("hops"), F.max("root_server"), F.count("server")).first()) == (99_999, 1, 100_000)


def test_cycles_with_and_without_a_second_link(spark, scratch):
    loc = build_location(spark, f"{scratch}/a", _players(*range(1, 9)), plan=((1, 2), (2, 3), (3, 1), (4, 1), (5, 4), (7, 6)))
    assert sorted(tuple(r) for r in groups.merge_plan_validation(spark, loc).collect()) == [(1, 2, "cycle"), (2, 3, "cycle"), (3, 1, "cycle")]
    loc = build_location(spark, f"{scratch}/b", _players(*range(1, 9)), plan=((1, 2), (1, 4), (2, 1), (5, 6), (5, 7)))
    found = sorted(tuple(r) for r in groups.merge_plan_validation(spark, loc).collect())
    assert found == [(1, 2, "cycle"), (1, 4, "cycle"), (2, 1, "cycle"), (5, 6, "duplicate_secondary"), (5, 7, "duplicate_secondary")]
    with pytest.raises(Exception, match="merges server away twice"):
        groups.resolve_merge_targets(spark, build_location(spark, f"{scratch}/c", {}, plan=((1, 2), (1, 3)))).collect()


@pytest.mark.parametrize(("a", "b", "same"), [("straße", "STRASSE", True), ("οδοσ", "ΟΔΟΣ", True), ("οδος", "ΟΔΟΣ", True), ("ẞ", "ss", True), ("ı", "i", False), ("Ab  ", "aB", True)])
def test_loose_names(spark, a, b, same):
    row = spark.createDataFrame([(a, b)], "a string, b string").repartition(1).select((loose_name_key(F.col("a")) == loose_name_key(F.col("b"))).alias("same")).first()
    assert row["same"] is same


def test_long_numbers_and_wide_blanks(spark):
    row = spark.createDataFrame([("18446744073709551616", "　")], "n string, t string").select(leading_integer(F.col("n")).alias("n"), info_state(F.col("t")).alias("t")).first()
    assert (int(row["n"]), row["t"]) == (18446744073709551616, "blank")


def test_keys_are_dealt_out_by_their_number(spark):
    """Made-up rows: a few keys repeat, and tasks follow from the row count, in one shuffle."""
    rows = spark.range(1000).selectExpr("cast(id % 2 as int) AS unit", "id % 990 AS id", "1 AS shard_id")
    merged = {"wealth": rows, "tong": rows}
    found = merged_key_conflicts(merged, ["unit"], rows=3 * KEYS_A_TASK)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "hashpartitioning(key_value" in plan and ", 4), REPARTITION_BY_NUM" in plan
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, merged_key_conflicts(merged, ["unit"]).collect())) and found.count() == 20
