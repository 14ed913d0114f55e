"""Whole-database merges: every table by its policy, staged, checked, published.

The steps of :func:`run_merge`:

1. compare the columns of the servers that are to be merged; units that differ
   are refused before anything is written, and the others go on;
2. skip the units that ``target`` already holds a manifest for;
3. merge each table by its policy and write it, partitioned by unit, to
   ``target/_staging/<attempt>/<table>``, with a line in a journal once it is whole;
4. from the *written* data, count rows per unit and table and compare them
   with rows in − dropped + generated, compare the rows' digests with those
   taken on writing, and look for repeated keys;
5. write one manifest per unit that passed, last, under ``target/_manifests``.

A unit is visible only through its manifest, so a stopped run leaves nothing
half-published. A rerun on the same inputs reads the journal and goes on after
the last whole table; once all units are checked, it writes nothing. Folders
without a line in the journal are never read. Spark's file commit protocol makes
each write all-or-nothing, and a lost executor only reruns its tasks.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shardmerge.operators.rows import row_digests
from shardmerge.plans import rules
from shardmerge.plans.policies import policy_for
from shardmerge.plans.reports import MERGED_KEYS, merged_key_conflicts, table_accounts
from shardmerge.plans.topology import PAIR_UNIT, POSITION, Membership, load_plan
from shardmerge.session import default_output, input_fingerprint, shared_dir
from shardmerge.sources.layouts import ColumnCheck, MixedShards
from shardmerge.sources.sinks import write_table
from shardmerge.sources.tables import SHARD_TABLES, Shards, list_shard_tables, path_exists

PARALLEL_TABLES = 6  # written at the same time
_TABLE_ENTRY = "path string, removed string, rows long, digest string"


@dataclass
class MergeRun:
    """``report``: one row per unit and table (policy, rows_a, rows_b,
    rows_out). ``status``: one row per unit (tables_written,
    conflicting_keys, counts_match, published). ``refused``: the units whose
    servers differ in columns, with the reason; nothing was written for them."""

    report: DataFrame
    status: DataFrame
    refused: DataFrame
    target: str


def _normalise(path: str) -> str:
    p = path.rstrip("/")
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
    return p + "/"


def check_target(location: str, target: str) -> None:
    """Refuse a target inside the input location or containing it: writing
    there could overwrite the data being read."""
    a, b = _normalise(location), _normalise(target)
    if a.startswith(b) or b.startswith(a):
        raise ValueError(f"merge target {target!r} overlaps input {location!r}")


def _manifest_schema(unit) -> T.StructType:
    fields = [T.StructField(u, T.LongType() if u == "secondary_server" else T.IntegerType()) for u in unit]
    fields += [
        T.StructField("table_name", T.StringType()),
        T.StructField("policy", T.StringType()),
        T.StructField("rows_a", T.LongType()),
        T.StructField("rows_b", T.LongType()),
        T.StructField("rows_out", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("columns", T.StringType()),  # the merged table's schema, as a table without rows has no files
        T.StructField("tables_written", T.IntegerType()),
        T.StructField("conflicting_keys", T.LongType()),
        T.StructField("counts_match", T.BooleanType()),
        T.StructField("published", T.BooleanType()),
    ]
    return T.StructType(fields)


def read_manifests(spark: SparkSession, target: str, unit) -> DataFrame:
    """Manifest rows of the units published in ``target`` (empty if none)."""
    path = f"{target}/_manifests"
    schema = _manifest_schema(unit)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(path)


def read_published(spark: SparkSession, target: str, table: str, unit=("primary_server", "secondary_server")) -> DataFrame:
    """The published rows of ``table`` for every unit with a manifest.

    Units may have been published by several runs, and with different columns: a
    column that a unit's table lacks is NULL there, and one that units store in
    several types is read as text.
    """
    manifests = read_manifests(spark, target, list(unit)).where(F.col("table_name") == table)
    runs: dict[str, list[str]] = {}
    for r in manifests.select("path").distinct().orderBy("path").collect():
        if path_exists(spark, r["path"]):
            runs.setdefault(r["path"].split(f"/{unit[0]}=")[0], []).append(r["path"])
    if not runs:
        entry = manifests.first()
        if entry is None:
            raise FileNotFoundError(f"no published table {table!r} in {target!r}")
        return spark.createDataFrame([], T.StructType.fromJson(json.loads(entry["columns"])))
    parts = [spark.read.option("basePath", base).parquet(*paths) for base, paths in runs.items()]
    types: dict[str, set[str]] = {}
    for name, kind in (column for part in parts for column in part.dtypes):
        types.setdefault(name, set()).add(kind)
    mixed = {name: F.col(f"`{name}`").cast("string") for name, kinds in types.items() if len(kinds) > 1}
    parts = [part.withColumns({name: text for name, text in mixed.items() if name in part.columns}) for part in parts]
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)


def _work_name(spark: SparkSession, location: str, names: list[str], settings: tuple) -> str:
    """Names a merge by its input files and settings, so that a rerun finds its journal."""
    inputs = input_fingerprint(spark, location, tables=["merge_plan", *names])
    return hashlib.sha256(repr((inputs, sorted(names), settings)).encode()).hexdigest()[:16]


@dataclass
class Journal:
    """What a merge has finished, so that it can go on after a stop.

    One line is added per table after its rows are written, and one per unit
    and table once all are checked. A table that was cut off has no line: it is
    written anew to another folder and the fragment is never read.
    """

    spark: SparkSession
    folder: str
    unit: list[str]

    def _read(self, kind: str, schema) -> DataFrame:
        path = f"{self.folder}/{kind}"
        return self.spark.read.schema(schema).json(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def tables(self) -> dict[str, Row]:
        rows = self._read("tables", f"{_TABLE_ENTRY}, table_name string").orderBy(F.desc("path")).collect()
        return {r["table_name"]: r for r in rows if path_exists(self.spark, r["path"])}

    def add_table(self, table: str, entry: tuple) -> None:
        # a folder for each table, as several are added at the same time
        self.spark.createDataFrame([entry], _TABLE_ENTRY).coalesce(1).write.mode("append").json(f"{self.folder}/tables/table_name={table}")

    def checked(self) -> DataFrame:
        return self._read("checked", _manifest_schema(self.unit))

    def add_checked(self, rows: DataFrame) -> None:
        rows.coalesce(1).write.mode("append").json(f"{self.folder}/checked")  # one small row per unit and table


def _write_table(spark: SparkSession, result: rules.Merged, table: str, attempt: str, unit: list[str]) -> tuple:
    """Write a merged table and the rows its rule removed; returns the journal's entry.

    The sum of the rows' digests is taken while they are written, whatever their
    order. Rows are first gathered by unit, in files of even size.
    """
    seen = Observation()
    rows = result.out.hint("rebalance", *unit).observe(seen, F.count(F.lit(1)).alias("rows"), row_digests(result.out).alias("digest"))
    path, removed = f"{attempt}/{table}", None
    rows.write.mode("errorifexists").partitionBy(*unit).parquet(path)
    if result.dropped is not None:
        # kept whole beside the merged table; the reconciliation counts them from there
        removed = f"{attempt}/_removed/{table}"
        write_table(spark, result.dropped.select(*result.out.columns).hint("rebalance", *unit), removed, unit)
    return path, removed, seen.get["rows"], str(seen.get["digest"] or 0)


def _read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def _damaged(written: dict, wanted: dict, entries: dict, unit: list[str]) -> DataFrame | None:
    """Units with a table whose stored rows aren't those that were merged.

    The digests of all stored tables are compared with those noted on writing.
    Only a table that differs is merged again, to find the units concerned.
    """
    stored = reduce(DataFrame.union, [df.groupBy(*unit).agg(F.count(F.lit(1)).alias("rows"), row_digests(df).alias("digest")).withColumn("table_name", F.lit(t)) for t, df in written.items()])
    shared_dir(stored.sparkSession)
    stored = stored.checkpoint()
    sums = {r["table_name"]: r for r in stored.groupBy("table_name").agg(F.sum("rows").alias("rows"), F.sum("digest").alias("digest")).collect()}
    found = []
    for t, entry in entries.items():
        now = (sums[t]["rows"], str(sums[t]["digest"])) if t in sums else (0, "0")
        if now != (entry["rows"], entry["digest"]):
            right = wanted[t].groupBy(*unit).agg(F.count(F.lit(1)).alias("_rows"), row_digests(wanted[t]).alias("_digest"))
            both = right.join(stored.where(F.col("table_name") == t), unit, "full")
            found.append(both.where(~(F.col("rows").eqNullSafe(F.col("_rows")) & F.col("digest").eqNullSafe(F.col("_digest")))).select(*unit))
    return reduce(DataFrame.union, found).distinct() if found else None


def _merge_units(spark: SparkSession, shards: Shards, todo: Membership, names: list[str], options: rules.Options, target: str, work: str) -> DataFrame:
    """Write and check every table of the units in ``todo``; one row per unit and table.

    What the journal of an earlier run holds is taken from there.
    """
    unit = list(todo.unit)
    journal = Journal(spark, f"{target}/_journal/{work}", unit)
    if not (known := journal.checked()).isEmpty():
        return known
    attempt = f"{target}/_staging/{uuid.uuid4().hex}"
    results = {t: rules.apply_policy(policy_for(t), t, shards, todo, options) for t in names}
    missing = [t for t in names if t not in journal.tables()]
    with ThreadPoolExecutor(PARALLEL_TABLES) as pool:  # small tables don't keep a cluster busy one by one
        list(pool.map(lambda t: journal.add_table(t, _write_table(spark, results[t], t, attempt, unit)), missing))
    entries = journal.tables()
    written = {t: _read_back(spark, entries[t]["path"], r.out) for t, r in results.items()}
    merged = {t: rules.Merged(written[t], _read_back(spark, entries[t]["removed"], r.out) if r.dropped is not None else None, r.generated) for t, r in results.items()}

    accounts = table_accounts(shards, todo, names, options, merged=merged)
    keys_of = [(t, ("username", "server_id")) if t == "account" and options.tag_accounts else (t, k) for t, k in MERGED_KEYS]
    keyed = sum(entries[t]["rows"] for t, _ in keys_of if t in entries)
    conflicts = merged_key_conflicts(written, unit, keys_of, keyed).groupBy(*unit).agg(F.count(F.lit(1)).alias("conflicting_keys"))
    damaged = _damaged(written, {t: r.out for t, r in results.items()}, entries, unit)
    whole = Window.partitionBy(*unit)  # one row per table
    balanced = F.col("rows_in") - F.col("dropped") + F.col("generated") == F.col("rows_out")
    checked = accounts.join(conflicts, unit, "left").withColumn("conflicting_keys", F.coalesce("conflicting_keys", F.lit(0)))
    checked = checked.withColumn("tables_written", F.count(F.lit(1)).over(whole).cast("int")).withColumn("counts_match", F.min(balanced).over(whole))
    if damaged is not None:
        checked = checked.join(damaged.withColumn("_damaged", F.lit(True)), unit, "left").withColumn("counts_match", F.col("counts_match") & F.col("_damaged").isNull())
    checked = checked.withColumn("published", F.col("counts_match") & (F.col("conflicting_keys") == 0))
    bases = F.create_map(*[F.lit(x) for t, e in entries.items() for x in (t, e["path"])])
    path = F.concat(bases[F.col("table_name")], *[F.concat(F.lit(f"/{u}="), F.col(u).cast("string")) for u in unit])
    columns = F.create_map(*[F.lit(x) for t, r in results.items() for x in (t, r.out.schema.json())])[F.col("table_name")]
    journal.add_checked(checked.withColumn("path", path).withColumn("columns", columns).select(*_manifest_schema(unit).names))
    return journal.checked()


def _refusals(differences: DataFrame, unit: list[str]) -> DataFrame:
    """One row per unit that can't be merged, naming servers, tables and columns."""
    text = F.concat(F.lit("columns differ in "), "table_name", F.lit("."), "column_name", F.lit(" ("), F.array_join("servers", ", "), F.lit(")"))
    return differences.groupBy(*unit).agg(F.array_join(F.array_sort(F.collect_list(text)), "; ").alias("reason"))


def run_merge(
    spark: SparkSession,
    location: str,
    target: str,
    kind: str = "pair",
    options: rules.Options = rules.Options(),
    tables=None,
) -> MergeRun:
    """Merge every unit of the plan (pairs or groups), write, check, publish."""
    check_target(location, target)
    shared_dir(spark)
    plan = load_plan(spark, location)
    full = plan.pairs() if kind == "pair" else plan.groups()
    unit = list(full.unit)
    names = list_shard_tables(spark, location) if tables is None else list(tables)
    done = read_manifests(spark, target, unit)
    published = done.select(*unit).distinct()

    columns = ColumnCheck(spark, location, names, full.df, unit, POSITION)
    refused = _refusals(columns.differences(), unit)
    found = spark.createDataFrame([], _manifest_schema(unit))
    for members, files in columns.variants(refused):
        todo = Membership(members.join(published, unit, "left_anti"), full.unit, full.rows)
        if not todo.df.isEmpty():
            work = _work_name(spark, location, names, (kind, options, sorted(files.items())))
            found = found.union(_merge_units(spark, MixedShards(spark, location, files=files), todo, names, options, target, work))
    ready = found.where("published").join(published, unit, "left_anti")
    if not ready.isEmpty():
        ready.repartition(*unit).write.mode("append").partitionBy(*unit).json(f"{target}/_manifests")

    rows = found.unionByName(done.join(found.select(*unit).distinct(), unit, "left_anti"))
    status = rows.select(*unit, "tables_written", "conflicting_keys", "counts_match", "published").distinct()
    nothing = refused.select(*unit, F.lit(0).alias("tables_written"), F.lit(0).cast("long").alias("conflicting_keys"), F.lit(False).alias("counts_match"), F.lit(False).alias("published"))
    return MergeRun(rows.select(*unit, "table_name", "policy", "rows_a", "rows_b", "rows_out"), status.union(nothing), refused, target)


def _target(spark: SparkSession, location: str, job: str, target: str | None) -> str:
    if target:
        return target
    return default_output(spark, location, job, tables=["merge_plan", *list_shard_tables(spark, location)])


def merge_servers(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Merge both servers' whole databases for every plan row by the preset
    per-table rules; returns one report row per pair and table."""
    return run_merge(spark, location, _target(spark, location, "merge", target)).report


def publish_merge(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Stage, check and publish every pair; one status row per pair."""
    return run_merge(spark, location, _target(spark, location, "merge", target)).status


def resume_merge(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Finish an interrupted merge: published pairs are detected by their
    manifest and neither rewritten nor re-notified, whole tables are taken from
    the journal, and only what is missing is merged again. On
    finished work it changes nothing and returns the same report."""
    return run_merge(spark, location, _target(spark, location, "merge", target)).report


def merge_further_tables(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Merge the tables that a server's database holds beyond the usual eleven.

    The tables are those found at ``location``. The report also has each merged
    table's greatest id (``rid`` where that is its key), NULL without one.
    """
    names = [t for t in list_shard_tables(spark, location) if t not in SHARD_TABLES]
    if not names:
        return spark.createDataFrame([], "primary_server int, secondary_server long, table_name string, policy string, rows_a long, rows_b long, rows_out long, greatest_id long")
    target = _target(spark, location, "further-tables", target)
    report, unit, greatest = run_merge(spark, location, target, tables=names).report, list(PAIR_UNIT), []
    for t in names:
        rows = read_published(spark, target, t)
        key = next((c for c in ("id", "rid") if c in rows.columns), None)
        if key:
            greatest.append(rows.groupBy(*unit).agg(F.max(F.col(key).cast("long")).alias("greatest_id")).withColumn("table_name", F.lit(t)))
    if not greatest:
        return report.withColumn("greatest_id", F.lit(None).cast("long"))
    return report.join(reduce(DataFrame.unionByName, greatest), [*unit, "table_name"], "left")


def merge_server_group(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Merge every server of each merge group in one pass (shard k offset by
    k × 20,000,000, many-way renames, pools folded in group order); returns
    one report row per group and table."""
    return run_merge(spark, location, _target(spark, location, "group-merge", target), kind="group").report
