"""Positions in groups, power rankings and clashes of re-keyed ids, against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from shardmerge.operators.ordering import totals_before
from shardmerge.plans import audits, groups
from tests.fixtures import build_location, frame


def test_totals_before_in_a_large_and_a_null_group(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["hot", "hot", "hot", "cold", None]), i, rng.randrange(9)) for i in range(2000)]
    table = spark.createDataFrame(rows, "g string, at int, n long").repartition(7)
    want, sums = {}, defaultdict(int)
    for g, at, n in rows:
        want[at] = (sums[g], g)
        sums[g] += n
    got = {r["at"]: (r["_before"], r["_total"]) for r in totals_before(table, ["g"], [F.col("at")], F.col("n")).collect()}
    assert got == {at: (before, sums[g]) for at, (before, g) in want.items()}
    assert totals_before(table.limit(0), ["g"], [F.col("at")]).count() == 0


def test_ranks_with_ties_over_a_chain_of_servers(spark, scratch):
    rng = random.Random(2)
    fights = [{"shard_id": s, "player_id": f"{'r' if i % 5 == 0 else ''}{s}-{i}", "power": rng.randrange(40)} for s in (1, 2, 3, 9) for i in range(60)]
    loc = build_location(spark, f"{scratch}/in", {"title_fight": fights, "player": [{"shard_id": 2, "id": "2-1", "name": "Ann", "server_id": 2}]}, plan=((3, 2), (2, 1)))
    rows = [r for r in fights if r["shard_id"] != 9 and not r["player_id"].startswith("r")]
    above = lambda r, others: 1 + sum(o["power"] > r["power"] for o in others)
    want = {r["player_id"]: (above(r, [o for o in rows if o["shard_id"] == r["shard_id"]]), above(r, rows)) for r in rows}
    got = groups.rebuild_power_ranking(spark, loc, f"{scratch}/out").collect()
    assert {r["player_id"]: (r["old_rank"], r["new_rank"]) for r in got} == want and len(got) == len(rows)
    assert {r["name"] for r in got if r["name"]} == {"Ann"}


def test_clashing_new_ids_are_found_from_row_counts(spark, scratch):
    sizes = {1: 10105, 101: 130, 10101: 15, 1001: 9, 2: 120, 201: 3, 20: 4}
    loc = build_location(spark, scratch, {})
    log = frame(spark, "wealth", [{"shard_id": 0, "id": "x"}]).drop("shard_id")
    counts = spark.createDataFrame(list(sizes.items()), "shard_id int, n int")
    counts.select("shard_id", F.explode(F.sequence(F.lit(1), "n"))).drop("col").crossJoin(log).write.mode("overwrite").parquet(f"{loc}/wealth.parquet")
    owners = defaultdict(set)
    for s, n in sizes.items():
        for k in range(1, n + 1):
            owners[f"{s}0{k}"].add(s)
    want = {(i, len(s), min(s), max(s)) for i, s in owners.items() if len(s) > 1}
    assert {tuple(r) for r in audits.rekey_ambiguity_check(spark, loc).collect()} == want and any(n == 3 for _, n, _, _ in want)
