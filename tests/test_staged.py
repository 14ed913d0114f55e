"""Stage-by-stage guild renames against a brute-force replay of the stages."""

from __future__ import annotations

import datetime as dt

from shardmerge.plans import groups
from tests.fixtures import build_location


def replay(rows, plan):
    """Run the pair rule stage after stage, as operators did by hand."""
    rows = [dict(r, home=r["shard_id"]) for r in rows]
    for stage in sorted({p["stage"] for p in plan}):
        for p in [p for p in plan if p["stage"] == stage]:
            a, b = p["primary_server"], p["secondary_server"]
            side_a = [r for r in rows if r["home"] == a]
            side_b = [r for r in rows if r["home"] == b]
            names_a = {r["name"] for r in side_a if r["name"] is not None}
            names_b = {r["name"] for r in side_b if r["name"] is not None}
            owners_a = {r["owner_name"] for r in side_a if r["owner_name"] is not None}
            both = names_a & names_b
            for r in side_a:
                if r["name"] in both:
                    r["name"] = f"{r['name']}_{a}"
            for r in side_b:
                if r["name"] in both:
                    r["name"] = f"{r['name']}_{b}"
                if r["owner_name"] is not None and r["owner_name"] in owners_a:
                    r["owner_name"] = f"{r['owner_name']}_{b}"
                r["home"] = a
    return sorted((r["home"], r["shard_id"], r["id"], r["name"], r["owner_name"]) for r in rows)


def test_staged_matches_replay(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    plan = [
        {"secondary_server": 3, "primary_server": 1, "stage": 1, "planned_at": t},
        {"secondary_server": 4, "primary_server": 2, "stage": 1, "planned_at": t},
        {"secondary_server": 2, "primary_server": 1, "stage": 2, "planned_at": t},
    ]
    names = ["Red", "Sky", "Blue", None, "Red_1"]
    owners = ["Ann", "Bo", None, "Cy"]
    rows = []
    for shard in (1, 2, 3, 4):
        for i in range(6):
            rows.append({"shard_id": shard, "id": shard * 100 + i, "name": names[(shard + i) % len(names)],
                         "owner_id": f"o{shard}{i}", "owner_name": owners[(shard * i) % len(owners)]})
    loc = build_location(spark, scratch, {"tong": rows}, plan=plan)
    got = sorted((r["root_server"], r["shard_id"], r["id"], r["name"], r["owner_name"]) for r in groups.staged_guild_names(spark, loc).collect())
    assert got == replay(rows, plan)
    assert any(name and name.count("_") >= 2 for *_, name, _ in got)
