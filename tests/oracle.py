"""Comparing a Spark job with its DuckDB SQL on the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, location: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(location, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def compare(df, sql: str, location: str):
    """Return (spark_columns, oracle_columns, only_in_spark, only_in_oracle)."""
    ocols, orows = duckdb_rows(sql, location)
    scols = df.columns
    srows = [tuple(_norm(r[c]) for c in scols) for r in df.collect()]
    index = {c: i for i, c in enumerate(ocols)}
    if set(ocols) != set(scols):
        return scols, ocols, None, None
    orows = [tuple(_norm(r[index[c]]) for c in scols) for r in orows]
    s, o = Counter(srows), Counter(orows)
    return scols, ocols, s - o, o - s
