"""Player merge: which names get the server suffix (pair and group rules)."""

from __future__ import annotations

from shardmerge.plans import groups, pairs
from tests.fixtures import build_location


def _players(rows):
    return [{"shard_id": s, "id": i, "name": n, "server_id": sv} for s, i, n, sv in rows]


def _names(df):
    return sorted((r["id"], r["name"]) for r in df.collect())


def test_pair_rename_cases(spark, scratch):
    rows = _players([
        (1, "1a", "Ann", 1), (3, "3a", "Ann", 3),          # cross-shard: only B's row
        (1, "1b", "Bo", 1), (1, "1c", "Bo", 1),            # duplicate inside A stays
        (3, "3c", "Cy", 3), (3, "3d", "Cy", 3),            # duplicate inside B: both suffixed
        (1, "1d", "Di", 1), (3, "3e", "Di", 2),            # B row with an older server number
        (1, "1e", "Ed", 1), (1, "1f", "Ed_3", 1), (3, "3f", "Ed", 3),  # new name already taken
        (1, "1g", None, 1), (3, "3g", None, 3),            # NULL names never renamed
        (1, "1h", "张三", 1), (3, "3h", "张三", 3),          # non-ASCII
        (1, "1i", "Bob", 1), (3, "3i", "bob", 3),          # case differs: exact rule keeps both
        (1, "1j", "Zed ", 1), (3, "3j", "zed", 3),         # trailing space and case
        (2, "2a", "Ann", 2),                               # shard outside the pair
    ])
    loc = build_location(spark, scratch, {"player": rows})
    got = dict(_names(pairs.merge_players(spark, loc)))
    assert got["3a"] == "Ann_3" and got["1a"] == "Ann"
    assert got["1b"] == "Bo" and got["1c"] == "Bo"
    assert got["3c"] == "Cy_3" and got["3d"] == "Cy_3"
    assert got["3e"] == "Di"
    assert got["3f"] == "Ed_3" and got["1f"] == "Ed_3"
    assert got["1g"] is None and got["3g"] is None
    assert got["3h"] == "张三_3"
    assert got["3i"] == "bob" and got["3j"] == "zed"
    assert "2a" not in got
    assert len(got) == 19

    loose = dict(_names(pairs.merge_players_collated(spark, loc)))
    assert loose["3i"] == "bob_3" and loose["1i"] == "Bob"
    assert loose["3j"] == "zed_3" and loose["1j"] == "Zed "
    renamed_exact = {i for i, n in _names(pairs.merge_players(spark, loc)) if n and n.endswith("_3") and i.startswith("3")}
    renamed_loose = {i for i, n in loose.items() if n and n.endswith("_3") and i.startswith("3")}
    assert renamed_exact <= renamed_loose

    audit = {r["id"]: (r["name"], r["new_name"]) for r in pairs.players_to_rename(spark, loc).collect()}
    assert audit["3a"] == ("Ann", "Ann_3") and "3e" not in audit and "1a" not in audit
    leftovers = {r["name"]: r["count"] for r in pairs.leftover_duplicate_names(spark, loc).collect()}
    assert leftovers == {"Bo": 2, "Cy_3": 2, "Di": 2, "Ed_3": 2}


def test_group_rule_counts_earlier_shards_only(spark, scratch):
    # Group of 1 (root), 2 and 3: 2 merges into 1 and 3 into 2.
    rows = _players([
        (1, "1a", "Ann", 1), (2, "2a", "Ann", 2), (3, "3a", "Ann", 3),
        (2, "2b", "Ben", 2), (3, "3b", "Ben", 3),
        (3, "3c", "Cat", 3), (3, "3d", "Cat", 3),
        (1, "1e", "Dan", 1),
        (2, "2e", "Dan", 1),
    ])
    loc = build_location(spark, scratch, {"player": rows}, plan=((2, 1), (3, 2)))
    got = dict(_names(groups.group_player_names(spark, loc)))
    assert got == {"1a": "Ann", "2a": "Ann_2", "3a": "Ann_3", "2b": "Ben", "3b": "Ben_3",
                   "3c": "Cat_3", "3d": "Cat_3", "1e": "Dan", "2e": "Dan"}
    roots = {r["root_server"] for r in groups.group_player_names(spark, loc).collect()}
    assert roots == {1}


def test_group_of_two_equals_pair(spark, scratch):
    rows = _players([(1, "1a", "Ann", 1), (3, "3a", "Ann", 3), (3, "3b", "Cy", 3), (3, "3c", "Cy", 3), (1, "1d", None, 1)])
    loc = build_location(spark, scratch, {"player": rows})
    pair = _names(pairs.merge_players(spark, loc))
    group = _names(groups.group_player_names(spark, loc))
    assert pair == group
