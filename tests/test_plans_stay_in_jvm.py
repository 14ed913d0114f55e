"""Physical plans: no Python UDFs, and scans read only the columns a job needs."""

from __future__ import annotations

import pytest

from shardmerge.jobs import JOBS

BATCH_JOBS = [n for n in JOBS if not n.startswith(("stream_", "merge_servers", "publish_", "resume_", "merge_server_group"))]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf(spark, small_dir, name):
    df = JOBS[name](spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize(
    "name, table_hint, allowed",
    [
        ("duplicate_player_names", "player.parquet", {"shard_id", "name"}),
        ("inbox_fanout_by_letter", "letters_player.parquet", {"shard_id", "letter_id", "player_id"}),
        ("id_offset_headroom", "master_relation.parquet", {"shard_id", "id"}),
        ("reconcile_gold_totals", "wealth.parquet", {"shard_id", "gold"}),
    ],
)
def test_scans_read_only_needed_columns(spark, small_dir, name, table_hint, allowed):
    df = JOBS[name](spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line and table_hint in line and "merge_plan" not in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: struct<")[1].split(">")[0]
        cols = {part.split(":")[0] for part in schema.split(",")}
        assert cols <= allowed, (name, cols)


def test_pair_scans_get_the_planned_shards(spark, small_dir):
    df = JOBS["merge_wealth"](spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line and "wealth.parquet" in line]
    assert scans and all("In(shard_id" in line for line in scans)
