"""Reading stacked shard tables.

A *location* is a folder holding one table per entry, either ``<name>.parquet``
(a file or a folder of part files) or a plain folder ``<name>``. Every shard
table starts with ``shard_id INT``, the server whose database the row came
from, so one scan covers every server and Catalyst can push shard filters
(and dynamic partition pruning, when the data is partitioned by shard) down
to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_COLUMN = "shard_id"

# The tables a game-server database holds in this data model, in the order the
# per-table merge rules are reported.
SHARD_TABLES = (
    "player",
    "tong",
    "letters",
    "letters_player",
    "money_tree_reward",
    "master_relation",
    "master_daily_target",
    "title_fight",
    "wealth",
    "player_fashion",
    "account",
)

PLAN_TABLE = "merge_plan"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def table_path(spark: SparkSession, location: str, name: str) -> str:
    """Return the path of table ``name`` under ``location``."""
    base = location.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if path_exists(spark, candidate):
        return candidate
    plain = f"{base}/{name}"
    if path_exists(spark, plain):
        return plain
    raise FileNotFoundError(f"table {name!r} not found under {location!r}")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one table in full; projections and filters are pushed down later."""
    return spark.read.parquet(table_path(spark, location, name))


def list_tables(spark: SparkSession, location: str) -> list[str]:
    """Names of the tables stored under ``location`` (the catalogue of a dump)."""
    fs, jpath = _hadoop_fs(spark, location.rstrip("/"))
    names = []
    for status in fs.listStatus(jpath):
        entry = status.getPath().getName()
        if entry.startswith(("_", ".")):
            continue
        if entry.endswith(".parquet"):
            names.append(entry[: -len(".parquet")])
        elif status.isDirectory():
            names.append(entry)
    return sorted(set(names))


def list_shard_tables(spark: SparkSession, location: str) -> list[str]:
    """Tables that hold shard data, recognised by their leading ``shard_id`` column.

    Only Parquet footers are read, never the rows.
    """
    found = []
    for name in list_tables(spark, location):
        schema = spark.read.parquet(table_path(spark, location, name)).schema
        if SHARD_COLUMN in schema.fieldNames():
            found.append(name)
    return found


def stream_table(spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open table ``name`` as a file stream.

    A table stored as a folder is watched as it is; a table stored as a single
    file is watched through its parent folder with a glob filter, because the
    file source only watches folders.
    """
    path = table_path(spark, location, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(parent)


@dataclass
class Shards:
    """Lazily opened shard tables of one location."""

    spark: SparkSession
    location: str
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.location, name)
        return self._cache[name]

    def plan(self) -> DataFrame:
        return self.table(PLAN_TABLE)

    def shard_rows(self, name: str, shard_id) -> DataFrame:
        """The rows of one server, with its ``shard_id`` column dropped."""
        return self.table(name).where(F.col(SHARD_COLUMN) == F.lit(shard_id)).drop(SHARD_COLUMN)


def stack_shards(frames: dict) -> DataFrame:
    """Stack per-server copies of one table (server id → DataFrame) into one
    table with a leading ``shard_id`` column.

    Columns are matched by name, never by position. A column missing from one
    server, an extra column, or a column whose type differs fails the stack
    with an error naming the server, so no server is merged into the wrong
    columns.
    """
    if not frames:
        raise ValueError("no shard tables to stack")
    items = sorted(frames.items())
    first_id, first = items[0]
    expected = {f.name: f.dataType for f in first.schema.fields if f.name != SHARD_COLUMN}
    parts = []
    for server, df in items:
        got = {f.name: f.dataType for f in df.schema.fields if f.name != SHARD_COLUMN}
        missing = sorted(set(expected) - set(got))
        extra = sorted(set(got) - set(expected))
        mismatched = sorted(c for c in set(expected) & set(got) if expected[c] != got[c])
        if missing or extra or mismatched:
            raise ValueError(
                f"server {server} does not match server {first_id}: missing {missing}, extra {extra}, type differs {mismatched}"
            )
        parts.append(df.select(F.lit(server).cast("int").alias(SHARD_COLUMN), *[F.col(c) for c in expected]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
