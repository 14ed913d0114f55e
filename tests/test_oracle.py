"""Every job that has DuckDB SQL returns exactly the rows that SQL returns."""

from __future__ import annotations

import pytest

from shardmerge.jobs import JOBS
from shardmerge.plans.sql import load_all
from tests.oracle import compare

SQL = load_all()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, mid_dir, name):
    df = JOBS[name](spark, mid_dir)
    scols, ocols, only_spark, only_sql = compare(df, SQL[name], mid_dir)
    assert only_spark is not None, f"columns differ: {scols} vs {ocols}"
    assert not only_spark and not only_sql, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_sql.values())} only in SQL, e.g. {list(only_sql)[:3]}"
    )
