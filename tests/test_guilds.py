"""Guild renames, owner-name suffixes and the rename-voucher notices."""

from __future__ import annotations

import datetime as dt

from shardmerge.plans import groups, pairs
from tests.fixtures import build_location

AS_OF = dt.datetime(2024, 1, 31, 10, 11, 12)


def _tong(rows):
    return [{"shard_id": s, "id": i, "name": n, "owner_id": o, "owner_name": on} for s, i, n, o, on in rows]


def _plan():
    return [{"secondary_server": 3, "primary_server": 1, "planned_at": AS_OF}]


def test_guild_cases(spark, scratch):
    rows = _tong([
        (1, 10, "Red", "10", "Ann"), (3, 30, "Red", "31", "Bo"),     # same guild name
        (1, 11, "Sky", "10", "Ann"), (3, 31, "Sky", "33", "Cy"),     # owner 10 leads two colliding guilds
        (3, 32, "Blue", "34", "Ann"),                                # owner name used in A
        (1, 12, "Solo", "12", "Di"), (1, 13, "Solo", "13", "Ed"),    # repeated inside A only
        (1, 14, "Lone", "", None), (3, 35, "Lone", "", None),        # leaderless colliding guilds
        (1, 15, None, "15", "Fay"), (3, 36, None, "36", "Gus"),      # NULL names never collide
    ])
    loc = build_location(spark, scratch, {"tong": rows}, plan=_plan())
    got = {r["id"]: (r["name"], r["owner_name"]) for r in pairs.merge_guilds(spark, loc).collect()}
    assert got[10] == ("Red_1", "Ann") and got[30] == ("Red_3", "Bo")
    assert got[11] == ("Sky_1", "Ann") and got[31] == ("Sky_3", "Cy")
    assert got[32] == ("Blue", "Ann_3")
    assert got[12] == ("Solo", "Di") and got[13] == ("Solo", "Ed")
    assert got[15] == (None, "Fay") and got[36] == (None, "Gus")
    collisions = {r["id"] for r in pairs.guild_name_collisions(spark, loc).collect()}
    assert collisions == {10, 30, 11, 31, 14, 35}
    owners = [(r["id"], r["new_owner_name"]) for r in pairs.owner_name_collisions(spark, loc).collect()]
    assert owners == [(32, "Ann_3")]

    inbox = sorted((r["shard_id"], r["player_id"], r["letter_id"], r["status"], r["expire"]) for r in pairs.notify_guild_collisions(spark, loc).collect())
    ms = 1706695872000
    expire = dt.datetime(2024, 2, 29, 10, 11, 12)
    assert inbox == [(1, "10", ms, 0, expire), (3, "31", ms + 1, 0, expire), (3, "33", ms + 1, 0, expire)]

    letters = sorted((r["shard_id"], r["id"], r["end_time"], r["attach"]) for r in pairs.guild_rename_letters(spark, loc).collect())
    assert letters == [(1, ms, dt.datetime(2024, 2, 7, 10, 11, 12), '[{"am":1,"spId":352107}]'),
                       (3, ms + 1, dt.datetime(2024, 2, 7, 10, 11, 12), '[{"am":1,"spId":352107}]')]


def test_letters_even_without_collision(spark, scratch):
    loc = build_location(spark, scratch, {"tong": _tong([(1, 10, "Red", "10", "Ann")])}, plan=_plan())
    assert pairs.notify_guild_collisions(spark, loc).count() == 0
    assert pairs.guild_rename_letters(spark, loc).count() == 2
    assert pairs.merge_letters(spark, loc).count() == 2
    assert [r["name"] for r in pairs.merge_guilds(spark, loc).collect()] == ["Red"]


def test_inbox_drops_only_empty_text(spark, scratch):
    inbox = [{"shard_id": 1, "player_id": p, "letter_id": 5} for p in ("", " ", None, "7", "7")]
    inbox += [{"shard_id": 3, "player_id": p, "letter_id": 6} for p in ("", "8")]
    loc = build_location(spark, scratch, {"letters_player": inbox}, plan=_plan())
    kept = sorted((r["shard_id"], r["player_id"] or "<null>") for r in pairs.merge_inbox(spark, loc).collect())
    assert kept == [(1, " "), (1, "7"), (1, "7"), (1, "<null>"), (3, "8")]


def test_group_guild_names_suffix_once(spark, scratch):
    rows = _tong([(1, 10, "Red", "10", "Ann"), (2, 20, "Red", "20", "Ann"), (3, 30, "Red", "30", "Bo"),
                  (2, 21, "Sky", "21", "Bo"), (3, 31, "Sky", "31", "Ann")])
    loc = build_location(spark, scratch, {"tong": rows}, plan=((2, 1), (3, 1)))
    got = {r["id"]: (r["name"], r["owner_name"]) for r in groups.group_guild_names(spark, loc).collect()}
    assert got == {10: ("Red_1", "Ann"), 20: ("Red_2", "Ann_2"), 30: ("Red_3", "Bo_3"),
                   21: ("Sky_2", "Bo"), 31: ("Sky_3", "Ann_3")}
    staged = {r["id"]: r["name"] for r in groups.staged_guild_names(spark, loc).collect()}
    assert staged[10] in ("Red_1_1", "Red_1")
