"""Group jobs whose output has no SQL statement: checked against exact counts
and against the pair merge they generalise."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shardmerge.plans import groups
from shardmerge.plans.database import run_merge
from shardmerge.plans.topology import load_plan
from tests.fixtures import build_location


def test_approx_counts_within_five_percent(spark, mid_dir):
    members = load_plan(spark, mid_dir).groups()
    players = members.attach(spark.read.parquet(os.path.join(mid_dir, "player.parquet")))
    exact_names = {r[0]: r[1] for r in players.groupBy("root_server").agg(F.countDistinct("name")).collect()}
    wealth = members.attach(spark.read.parquet(os.path.join(mid_dir, "wealth.parquet")))
    exact_players = {r[0]: (r[1], r[2]) for r in wealth.groupBy("root_server").agg(F.count(F.lit(1)), F.countDistinct("player_id")).collect()}
    for r in groups.approx_distinct_names_by_group(spark, mid_dir).collect():
        assert abs(r["distinct_names"] - exact_names[r["root_server"]]) <= 0.05 * exact_names[r["root_server"]]
        assert r["shards"] == 4
    for r in groups.approx_active_players_by_group(spark, mid_dir).collect():
        rows, distinct = exact_players[r["root_server"]]
        assert r["rows"] == rows
        assert abs(r["active_players"] - distinct) <= 0.05 * distinct


def _two_server_shards():
    return {
        "player": [{"shard_id": 1, "id": "1a", "name": "Ann", "server_id": 1}, {"shard_id": 3, "id": "3a", "name": "Ann", "server_id": 3}],
        "tong": [{"shard_id": 1, "id": 10, "name": "Red", "owner_id": "1a", "owner_name": "Ann"},
                 {"shard_id": 3, "id": 30, "name": "Red", "owner_id": "3a", "owner_name": "Ann"}],
        "letters_player": [{"shard_id": 1, "player_id": "", "letter_id": 1}, {"shard_id": 3, "player_id": "3a", "letter_id": 2}],
        "money_tree_reward": [{"shard_id": 1, "id": "1", "pool": 2.0, "info": "[]"}, {"shard_id": 3, "id": "1", "pool": 3.0, "info": "[]"}],
        "master_relation": [{"shard_id": 1, "id": 1}, {"shard_id": 3, "id": 1}],
        "master_daily_target": [{"shard_id": 3, "rid": 1}],
        "title_fight": [{"shard_id": 1, "player_id": "r1"}, {"shard_id": 3, "player_id": "3a"}],
        "wealth": [{"shard_id": 1, "id": "101"}, {"shard_id": 3, "id": "301"}],
        "account": [{"shard_id": 1, "username": "u1"}, {"shard_id": 3, "username": "u3"}],
    }


def test_group_merge_of_two_equals_pair_merge(spark, scratch):
    loc = build_location(spark, os.path.join(scratch, "in"), _two_server_shards())
    pair = run_merge(spark, loc, os.path.join(scratch, "pair"))
    group = run_merge(spark, loc, os.path.join(scratch, "group"), kind="group")
    cols = ["table_name", "policy", "rows_a", "rows_b", "rows_out"]
    assert sorted(tuple(r) for r in pair.report.select(*cols).collect()) == sorted(tuple(r) for r in group.report.select(*cols).collect())
    assert [r["published"] for r in group.status.collect()] == [True]


def test_group_merge_balances(spark, scratch, mid_dir):
    run = run_merge(spark, mid_dir, os.path.join(scratch, "group"), kind="group")
    report = {r["table_name"]: r for r in run.report.collect()}
    assert report["player"]["rows_a"] + report["player"]["rows_b"] == report["player"]["rows_out"]
    assert report["letters"]["rows_out"] == report["letters"]["rows_a"] + report["letters"]["rows_b"] + 4
    assert report["money_tree_reward"]["rows_out"] == report["money_tree_reward"]["rows_a"]
    assert all(r["counts_match"] for r in run.status.collect())
