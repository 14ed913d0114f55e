"""Cleaning rules, id offsets, dense re-keying and key checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from shardmerge.operators.keys import rekey_sequential
from shardmerge.plans import audits, pairs, reports
from shardmerge.plans.policies import policy_for
from tests.fixtures import build_location, frame


def test_bots_removed_both_sides(spark, scratch):
    ids = ["r-1", "rex", "ar", None, "R7", "7r", "r1234"]
    rows = [{"shard_id": s, "player_id": p, "power": 2} for s in (1, 3) for p in ids]
    loc = build_location(spark, scratch, {"title_fight": rows})
    kept = sorted((r["shard_id"], r["player_id"] or "<null>") for r in pairs.merge_title_fight(spark, loc).collect())
    assert kept == sorted((s, p) for s in (1, 3) for p in ("ar", "<null>", "R7", "7r"))
    clashes = {r["player_id"]: r["is_bot"] for r in pairs.title_fight_key_clashes(spark, loc).collect()}
    assert clashes == {"r-1": True, "rex": True, "ar": False, "R7": False, "7r": False, "r1234": True}


def test_offsets_keep_children_with_parents(spark, scratch):
    rel = [{"shard_id": 1, "id": 1}, {"shard_id": 3, "id": 1}, {"shard_id": 1, "id": 20000001}]
    tgt = [{"shard_id": 3, "rid": 1}, {"shard_id": 1, "rid": 1}, {"shard_id": 3, "rid": 99}]
    loc = build_location(spark, scratch, {"master_relation": rel, "master_daily_target": tgt})
    ids = sorted((r["shard_id"], r["id"]) for r in pairs.merge_master_relations(spark, loc).collect())
    assert ids == [(1, 1), (1, 20000001), (3, 20000001)]
    rids = sorted((r["shard_id"], r["rid"]) for r in pairs.merge_master_targets(spark, loc).collect())
    assert rids == [(1, 1), (3, 20000001), (3, 20000099)]
    check = pairs.offset_reference_check(spark, loc).collect()[0]
    assert (check["children"], check["matched_own"], check["matched_other"]) == (3, 2, 1)
    conflicts = [(r["table_name"], r["key_value"], r["first_shard"], r["last_shard"]) for r in reports.key_conflicts(spark, loc).collect()]
    assert ("master_relation", "20000001", 1, 3) in conflicts
    headroom = {r["shard_id"]: r["fits"] for r in audits.id_offset_headroom(spark, loc).collect()}
    assert headroom == {1: False, 3: True}


def test_orphans_cleaned_inside_own_shard(spark, scratch):
    players = [{"shard_id": 1, "id": "p1"}, {"shard_id": 3, "id": "p3"}]
    fashion = [{"shard_id": 1, "player_id": "p1"}, {"shard_id": 1, "player_id": "p3"}, {"shard_id": 1, "player_id": None},
               {"shard_id": 3, "player_id": "p3"}, {"shard_id": 3, "player_id": "p3"}, {"shard_id": 3, "player_id": ""}]
    loc = build_location(spark, scratch, {"player": players, "player_fashion": fashion})
    kept = sorted((r["shard_id"], r["player_id"] or "<null>") for r in audits.clean_fashion_orphans(spark, loc).collect())
    assert kept == [(1, "<null>"), (1, "p1"), (3, "p3"), (3, "p3")]
    cleaned = pairs.merge_fashion_cleaned(spark, loc).count()
    assert cleaned == 4 and pairs.merge_fashion(spark, loc).count() == 6
    profile = {(r["shard_id"], r["table_name"], r["reason"]): r["row_count"] for r in audits.cleaning_profile(spark, loc).collect()}
    assert profile == {(1, "player_fashion", "orphan"): 1, (3, "player_fashion", "orphan"): 1}


def test_rekey_dense_and_stable(spark):
    rows = [{"shard_id": 3, "id": str(i)} for i in range(11)] + [{"shard_id": 101, "id": "x"}, {"shard_id": 1, "id": "y"}]
    df = frame(spark, "wealth", rows)
    out = rekey_sequential(df)
    ids = sorted(r["id"] for r in out.rows.where("shard_id = 3").collect())
    assert ids == sorted(["301", "302", "303", "304", "305", "306", "307", "308", "309", "3010", "3011"])
    assert all(r["dense"] for r in out.check.collect())
    again = rekey_sequential(df.repartition(7)).rows
    assert sorted(map(tuple, out.rows.select("old_id", "id").collect())) == sorted(map(tuple, again.select("old_id", "id").collect()))


def test_rekey_ambiguity(spark, scratch):
    # Shard 1 with 101 rows and shard 101 with 1 row both produce '10101'.
    rows = [{"shard_id": 1, "id": str(i)} for i in range(101)] + [{"shard_id": 101, "id": "a"}, {"shard_id": 2, "id": "b"}]
    loc = build_location(spark, scratch, {"wealth": rows})
    got = [(r["id"], r["shard_count"], r["least_shard"], r["greatest_shard"]) for r in audits.rekey_ambiguity_check(spark, loc).collect()]
    assert got == [("10101", 2, 1, 101)]


def test_policy_names():
    assert policy_for("level_rank") == "reset"
    assert policy_for("x_tong_battle") == "reset"
    assert policy_for("arena") == "reset"
    assert policy_for("arena_log") == "append"
    assert policy_for("guaji") == "drop_blank_b"
    assert policy_for("sequence") == "keep_primary"
    assert policy_for("money_tree") == "append"
    assert policy_for("tong") == "rename_both"


def test_reconcile_balances(spark, scratch):
    inbox = [{"shard_id": s, "player_id": p, "letter_id": 1} for s in (1, 3) for p in ("", "a", None)]
    titles = [{"shard_id": s, "player_id": p} for s in (1, 3) for p in ("r1", "p")]
    tong = [{"shard_id": 1, "id": 1, "name": "Red", "owner_id": "o1"}, {"shard_id": 3, "id": 2, "name": "Red", "owner_id": "o3"}]
    pool = [{"shard_id": 1, "id": "1", "pool": 1.0, "info": "[]"}, {"shard_id": 3, "id": "1", "pool": 1.0, "info": "[]"}]
    loc = build_location(spark, scratch, {"letters_player": inbox, "title_fight": titles, "tong": tong, "money_tree_reward": pool})
    rows = {r["table_name"]: r for r in reports.reconcile_row_counts(spark, loc).collect()}
    assert all(r["balanced"] for r in rows.values())
    assert (rows["letters_player"]["dropped"], rows["letters_player"]["generated"], rows["letters_player"]["rows_out"]) == (2, 2, 6)
    assert (rows["letters"]["generated"], rows["letters"]["rows_out"]) == (2, 2)
    assert (rows["money_tree_reward"]["dropped"], rows["money_tree_reward"]["rows_out"]) == (1, 1)
    assert rows["title_fight"]["dropped"] == 2
