"""Staged publishing, resuming a merge, and restartable streams."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from shardmerge.__main__ import main
from shardmerge.plans.database import read_published, run_merge
from shardmerge.streaming import routes
from tests.fixtures import build_location, frame


def _clean_shards():
    return {
        "player": [{"shard_id": 1, "id": "1a", "name": "Ann", "server_id": 1}, {"shard_id": 3, "id": "3a", "name": "Ann", "server_id": 3}],
        "tong": [{"shard_id": 1, "id": 10, "name": "Red", "owner_id": "1a", "owner_name": "Ann"},
                 {"shard_id": 3, "id": 30, "name": "Red", "owner_id": "3a", "owner_name": "Ann"}],
        "letters_player": [{"shard_id": 1, "player_id": "", "letter_id": 1}, {"shard_id": 3, "player_id": "3a", "letter_id": 2}],
        "money_tree_reward": [{"shard_id": 1, "id": "1", "pool": 2.0, "info": '[{"a":1}]'}, {"shard_id": 3, "id": "1", "pool": 3.0, "info": '[{"b":2}]'}],
        "wealth": [{"shard_id": 1, "id": "101", "gold": 5}, {"shard_id": 3, "id": "301", "gold": 7}],
        "account": [{"shard_id": 1, "username": "u1"}, {"shard_id": 3, "username": "u3"}],
    }


def test_publish_and_resume(spark, scratch):
    loc = build_location(spark, os.path.join(scratch, "in"), _clean_shards())
    target = os.path.join(scratch, "out")
    first = run_merge(spark, loc, target)
    status = first.status.collect()
    assert [(r["tables_written"], r["conflicting_keys"], r["counts_match"], r["published"]) for r in status] == [(11, 0, True, True)]
    report = sorted(tuple(r) for r in first.report.collect())
    manifests = glob.glob(os.path.join(target, "_manifests", "*", "*", "*.json"))
    assert manifests
    players = sorted(r["name"] for r in read_published(spark, target, "player").collect())
    assert players == ["Ann", "Ann_3"]
    letters = read_published(spark, target, "letters").count()
    assert letters == 2

    again = run_merge(spark, loc, target)
    assert sorted(tuple(r) for r in again.report.collect()) == report
    assert sorted(glob.glob(os.path.join(target, "_manifests", "*", "*", "*.json"))) == sorted(manifests)
    assert read_published(spark, target, "letters").count() == letters


def test_conflicting_pair_not_published(spark, scratch):
    shards = _clean_shards()
    shards["wealth"] = [{"shard_id": 1, "id": "1"}, {"shard_id": 3, "id": "1"}]
    loc = build_location(spark, os.path.join(scratch, "in"), shards)
    target = os.path.join(scratch, "out")
    run = run_merge(spark, loc, target)
    r = run.status.collect()[0]
    assert (r["conflicting_keys"], r["counts_match"], r["published"]) == (1, True, False)
    assert not glob.glob(os.path.join(target, "_manifests", "*", "*", "*.json"))


def test_target_overlapping_input_refused(spark, scratch):
    loc = build_location(spark, os.path.join(scratch, "in"), _clean_shards())
    with pytest.raises(ValueError):
        run_merge(spark, loc, os.path.join(loc, "merged"))


def test_stream_restart_neither_loses_nor_repeats(spark, scratch):
    loc = os.path.join(scratch, "in")
    build_location(spark, loc, {}, plan=((3, 1),))
    wealth_dir = os.path.join(loc, "wealth.parquet")
    shutil.rmtree(wealth_dir)
    batch1 = [{"shard_id": s, "id": f"{s}-{i}", "player_id": "p"} for s in (1, 3, 5) for i in range(3)]
    frame(spark, "wealth", batch1).coalesce(1).write.parquet(wealth_dir)
    target = os.path.join(scratch, "stream")
    first = routes.stream_wealth_to_root(spark, loc, target)
    assert first.count() == 9
    assert {(r["shard_id"], r["root_server"]) for r in first.collect()} == {(1, 1), (3, 1), (5, 5)}
    batch2 = [{"shard_id": 3, "id": "3-0", "player_id": "q"}, {"shard_id": 1, "id": "1-new", "player_id": "q"}]
    frame(spark, "wealth", batch2).coalesce(1).write.mode("append").parquet(wealth_dir)
    second = routes.stream_wealth_to_root(spark, loc, target)
    assert second.count() == 11
    conflicts = {(r["id"], r["shard_count"], r["row_count"]) for r in routes.stream_wealth_id_conflicts(spark, loc, os.path.join(scratch, "c")).collect()}
    assert conflicts == set()
    third = routes.stream_wealth_to_root(spark, loc, target)
    assert third.count() == 11


def test_streams_go_on_in_their_default_folder(spark, scratch):
    """Nothing has arrived at first; then an id clashes with one that came before the stop."""
    loc = build_location(spark, f"{scratch}/in", {}, plan=((3, 1),))
    assert routes.stream_inbox_to_root(spark, loc).count() == routes.stream_wealth_to_root(spark, loc).count() == 0
    counts = []
    for batch in ([{"shard_id": 1, "id": "7"}, {"shard_id": 1, "id": "8"}], [{"shard_id": 3, "id": "7"}]):
        frame(spark, "wealth", batch).coalesce(1).write.mode("append").parquet(f"{loc}/wealth.parquet")
        clashes = [tuple(r) for r in routes.stream_wealth_id_conflicts(spark, loc).collect()]
        counts.append((routes.stream_wealth_to_root(spark, loc).count(), clashes))
    assert counts == [(2, []), (3, [(1, "7", 2, 2)])]


def test_target_option(spark, scratch, capsys):
    loc = build_location(spark, f"{scratch}/in", _clean_shards())
    main(["rebuild_power_ranking", loc, "--target", f"{scratch}/ranks"])
    assert "new_rank" in capsys.readouterr().out and os.listdir(f"{scratch}/ranks")
    with pytest.raises(SystemExit):
        main(["merge_players", loc, "--target", scratch])


def test_removed_rows_are_quarantined(spark, scratch):
    loc = build_location(spark, os.path.join(scratch, "in"), _clean_shards())
    target = os.path.join(scratch, "out")
    run_merge(spark, loc, target)
    removed = glob.glob(os.path.join(target, "_staging", "*", "_removed", "letters_player"))
    assert len(removed) == 1
    rows = spark.read.parquet(removed[0]).collect()
    assert [(r["shard_id"], r["player_id"]) for r in rows] == [(1, "")]


def test_tagged_accounts_checked_with_server(spark, scratch):
    from shardmerge.plans.rules import Options

    shards = _clean_shards()
    shards["account"] = [{"shard_id": 1, "username": "same"}, {"shard_id": 3, "username": "same"}]
    loc = build_location(spark, os.path.join(scratch, "in"), shards)
    plain = run_merge(spark, loc, os.path.join(scratch, "plain")).status.collect()[0]
    tagged = run_merge(spark, loc, os.path.join(scratch, "tagged"), options=Options(tag_accounts=True)).status.collect()[0]
    assert (plain["conflicting_keys"], plain["published"]) == (1, False)
    assert (tagged["conflicting_keys"], tagged["published"]) == (0, True)
