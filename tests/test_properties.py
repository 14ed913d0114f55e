"""Property tests against brute-force versions written in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shardmerge.operators.collisions import suffix_repeated_names
from shardmerge.operators.keys import rekey_sequential
from shardmerge.plans.topology import MergePlan
from tests.fixtures import frame

NAMES = st.sampled_from(["Ann", "ann", "Bo", "Bo ", "张三", None])
PLAYER = st.tuples(st.sampled_from([1, 3, 5]), NAMES, st.sampled_from([1, 3, 5, 1011]))


def expected_names(rows, plan):
    """Pair rule by brute force: for every plan row, B's rows with their own
    server number and a name held by two or more rows of A and B are suffixed."""
    out = []
    for b, a in plan:
        pair = [r for r in rows if r[0] in (a, b)]
        counts = Counter(r[1] for r in pair if r[1] is not None)
        for shard, name, server, pid in pair:
            renamed = shard == b and server == b and name is not None and counts[name] >= 2
            out.append((a, b, pid, f"{name}_{b}" if renamed else name))
    return sorted(out, key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(PLAYER, max_size=14))
def test_pair_rename_matches_brute_force(spark, players):
    rows = [(s, n, sv, f"p{i}") for i, (s, n, sv) in enumerate(players)]
    plan = [(3, 1), (5, 1)]
    df = frame(spark, "player", [{"shard_id": s, "id": pid, "name": n, "server_id": sv} for s, n, sv, pid in rows])
    pdf = frame(spark, "merge_plan", [{"secondary_server": b, "primary_server": a, "planned_at": dt.datetime(2024, 1, 1)} for b, a in plan])
    m = MergePlan(pdf).pairs()
    got = suffix_repeated_names(m.attach(df), m.unit).select("primary_server", "secondary_server", "id", "name").collect()
    assert sorted((r[0], r[1], r[2], r[3]) for r in got) == expected_names(rows, plan)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([1, 3, 101]), st.integers(0, 50)), max_size=40, unique=True), st.integers(1, 6))
def test_rekey_is_dense_and_partition_independent(spark, rows, parts):
    df = frame(spark, "wealth", [{"shard_id": s, "id": str(i)} for s, i in rows])
    first = rekey_sequential(df, bucket_rows=3)
    second = rekey_sequential(df.repartition(parts), bucket_rows=3)
    a = sorted((r["shard_id"], r["old_id"], r["id"]) for r in first.rows.collect())
    b = sorted((r["shard_id"], r["old_id"], r["id"]) for r in second.rows.collect())
    assert a == b
    per_shard = Counter(s for s, _ in rows)
    for shard, n in per_shard.items():
        assert sorted(i for s, _, i in a if s == shard) == sorted(f"{shard}0{k}" for k in range(1, n + 1))
