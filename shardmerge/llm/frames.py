"""Running a function over the texts of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from shardmerge.session import shared_dir

SLICE_ROWS = 1000  # rows handled at once inside a batch, which bounds a task's Python memory
FILE_ROWS = 100_000  # small rows in each file of a saved table, where their number is known


def as_schema(schema: str | StructType) -> StructType:
    return schema if isinstance(schema, StructType) else _parse_datatype_string(schema)


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, b.num_rows, SLICE_ROWS))


def _columns(values: dict, fields: pa.Schema | pa.StructType) -> list[pa.Array]:
    return [values[f.name] if isinstance(values[f.name], pa.Array) else pa.array(values[f.name], f.type) for f in fields]


def map_rows(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with small input slices and outputs given as columns.

    ``function`` gets an iterator of record batches of at most ``SLICE_ROWS``
    rows and yields dicts of equally long columns, named as in ``schema``.
    """
    arrow = to_arrow_schema(target := as_schema(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in function(_sliced(batches)):
            yield pa.RecordBatch.from_arrays(_columns(values, arrow), schema=arrow)

    return df.mapInArrow(run, target)


def add_struct(df: DataFrame, name: str, function: Callable[[Iterator[pa.StructArray]], Iterator[dict]], schema: str) -> DataFrame:
    """``df`` with one more column, a struct that ``function`` computes.

    ``function`` gets the rows in slices, as struct arrays, and yields for each
    slice a dict of the new struct's fields. All columns of ``df`` pass through
    whatever their names are; one called ``name`` is replaced.
    """
    kept = [c for c in df.columns if c.lower() != name.lower()]
    packed = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
    fields = as_schema(schema)
    target = StructType().add(packed.schema["row"]).add("new", fields)
    arrow, inner = to_arrow_schema(target), to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: deque = deque()

        def rows() -> Iterator[pa.StructArray]:
            for batch in _sliced(batches):
                waiting.append(batch.column(0))
                yield batch.column(0)

        for values in function(rows()):
            new = pa.StructArray.from_arrays(_columns(values, inner), fields=list(inner))
            yield pa.RecordBatch.from_arrays([waiting.popleft(), new], schema=arrow)

    return packed.mapInArrow(run, target).select(*[F.col(f"row.`{c}`") for c in kept], F.col("new").alias(name))


def saved(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, with its lineage cut.

    If about how many ``rows`` it has is known, and they are small, they are
    gathered into few files. Each file costs a task whenever it is read, and on a
    local file system the executor also starts processes to set its permissions.
    """
    shared_dir(df.sparkSession)
    if rows is not None:
        df = df.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, rows // FILE_ROWS))
    return df.checkpoint()


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/documents.parquet")


def text_hash_mod(column: str, n: int) -> F.Column:
    """crc32 of an id's decimal text, modulo ``n``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % n
