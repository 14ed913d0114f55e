"""Merges that stop half-way, stored data that changes, and servers with other columns."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from shardmerge.plans import database
from shardmerge.plans.database import read_published, run_merge
from shardmerge.plans.reports import column_mismatch_check
from tests.fixtures import build_location, frame

TABLES = ["player", "letters", "wealth"]
PLAN = ((3, 1), (4, 2))


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    rows = {
        "player": [{"shard_id": s, "id": f"{s}a", "name": "Ann", "server_id": s} for s in (1, 2, 3, 4)],
        "wealth": [{"shard_id": s, "id": f"{s}0{i}", "gold": i} for s in (1, 2, 3, 4) for i in range(5)],
    }
    return build_location(spark, f"{tmp_path_factory.mktemp('servers')}/in", rows, plan=PLAN)


@pytest.fixture(scope="module")
def uninterrupted(spark, location, tmp_path_factory):
    target = f"{tmp_path_factory.mktemp('whole')}/out"
    run_merge(spark, location, target, tables=TABLES)
    return _published(spark, target)


def _published(spark, target):
    tables = {t: sorted(map(str, read_published(spark, target, t).collect())) for t in ("player", "letters", "wealth")}
    manifests = database.read_manifests(spark, target, ["primary_server", "secondary_server"]).drop("path")
    return tables, sorted(map(str, manifests.collect()))


@pytest.mark.parametrize("stop", ["while writing", "before the checks", "after one pair"])
def test_a_stopped_merge_goes_on(spark, scratch, location, uninterrupted, monkeypatch, stop):
    target, write = f"{scratch}/stopped", database._write_table

    def failing_write(spark, result, table, attempt, unit):
        if table == "wealth":
            result.out.limit(1).write.partitionBy(*unit).parquet(f"{attempt}/{table}")
            raise RuntimeError("stopped")
        return write(spark, result, table, attempt, unit)

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    if stop == "after one pair":
        run_merge(spark, location, target, tables=TABLES)
        lost = glob.glob(f"{target}/_manifests/primary_server=1/*/*.json")
        os.rename(lost[0], f"{scratch}/unpublished")  # as if the second manifest had never been written
    else:
        with monkeypatch.context() as patched, pytest.raises(RuntimeError):
            patched.setattr(database, *(("table_accounts", stopped) if stop == "before the checks" else ("_write_table", failing_write)))
            run_merge(spark, location, target, tables=TABLES)
    again = []
    monkeypatch.setattr(database, "_write_table", lambda *a: again.append(a[2]) or write(*a))
    run = run_merge(spark, location, target, tables=TABLES)
    assert _published(spark, target) == uninterrupted
    assert run.report.count() == 2 * len(TABLES)
    assert set(again) == ({"wealth"} if stop == "while writing" else set())


def test_a_changed_value_stops_publication(spark, scratch, location, monkeypatch):
    """One gold amount of the pair 1 and 3 is altered after the table was written."""
    write = database._write_table

    def altering(spark, result, table, attempt, unit):
        entry = write(spark, result, table, attempt, unit)
        if table != "wealth":
            return entry
        rows = spark.read.parquet(entry[0]).withColumn("gold", F.when(F.col("id") == "303", 99).otherwise(F.col("gold")))
        rows.write.partitionBy(*unit).parquet(f"{attempt}/altered")
        return f"{attempt}/altered", *entry[1:]

    monkeypatch.setattr(database, "_write_table", altering)
    status = run_merge(spark, location, f"{scratch}/out", tables=TABLES).status.collect()
    assert {(r["primary_server"], r["counts_match"], r["published"]) for r in status} == {(1, False, False), (2, True, True)}


def test_only_the_pair_with_other_columns_is_refused(spark, scratch):
    """Servers 3 and 5 lack vip and hold level as text; 5 merges with 7, which does too."""
    loc = build_location(spark, f"{scratch}/in", {}, plan=((3, 1), (4, 2), (7, 5)))
    players = frame(spark, "player", [{"shard_id": s, "id": f"{s}-{i}", "name": f"n{s}{i}", "server_id": s, "vip": i} for s in (1, 2, 3, 4, 5, 7) for i in range(3)])
    other = F.col("shard_id").isin(3, 5, 7)
    players.where(~other).write.mode("append").partitionBy("shard_id").parquet(f"{loc}/players")
    players.where(other).drop("vip").withColumn("level", F.col("level").cast("string")).write.mode("append").partitionBy("shard_id").parquet(f"{loc}/players")
    os.rename(f"{loc}/player.parquet", f"{scratch}/unused")
    os.rename(f"{loc}/players", f"{loc}/player.parquet")
    found = sorted(tuple(r) for r in column_mismatch_check(spark, loc).collect())
    assert found == [(1, 3, "player", "level", "type_differs", 3), (1, 3, "player", "vip", "missing_in_secondary", 3)]
    run = run_merge(spark, loc, f"{scratch}/out", tables=["player", "wealth"])
    assert {(r["primary_server"], r["tables_written"], r["published"]) for r in run.status.collect()} == {(1, 0, False), (2, 2, True), (5, 2, True)}
    (refused,) = run.refused.collect()
    assert refused["secondary_server"] == 3 and "player.level (server 1: int32, server 3: string)" in refused["reason"]
    players = read_published(spark, f"{scratch}/out", "player")
    assert {(r["shard_id"], r["level"], r["vip"] is None) for r in players.collect()} == {(2, "1", False), (4, "1", False), (5, "1", True), (7, "1", True)}
