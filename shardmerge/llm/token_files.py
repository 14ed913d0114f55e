"""Token-id files for training: flat unsigned integers and 64-bit offsets.

A dataset is a folder of shards. Shard k has

* ``ids-k.bin``: the token ids of its documents, one after another, as
  little-endian unsigned integers, of 16 bits if the vocabulary allows it and
  else of 32;
* ``offsets-k.bin``: little-endian unsigned 64-bit integers, the position of
  each document's first id in the shard, and last the shard's length;
* ``docs-k.bin``: the documents' ids as little-endian signed 64-bit integers.

Shards hold documents in ascending id order. ``write_token_files`` returns the
table of shards with the position where each begins in the whole dataset, the
prefix sum of the lengths before it. All files can be memory-mapped.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardmerge.llm.bpe import known_words, word_encoder
from shardmerge.llm.frames import map_rows, read_documents, saved
from shardmerge.session import shared_dir

END_ID = 1


def _local(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _write(path: str, data: bytes) -> None:
    """Write a file whole: a retried or repeated task replaces it with the same bytes."""
    system, name = _local(path)
    system.create_dir(os.path.dirname(name), recursive=True)
    part = f"{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        out.write(data)
    system.move(part, name)


def _read(path: str, kind: str) -> np.ndarray:
    """Map a file into memory, or read it where the store cannot be mapped."""
    system, name = _local(path)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(name, kind, "r") if os.path.getsize(name) else np.empty(0, kind)
    with system.open_input_file(name) as f:
        return np.frombuffer(f.read(), kind)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Encode every text, append ``end_id`` and write the shards' files.

    ``folder`` must be visible to all executors. Returns one row per shard:
    shard, n_docs, n_tokens and base, the number of ids in all shards before.
    The number of shards is that of the session's shuffle partitions at most.

    A null text counts as empty and holds only the end id. Rows without a
    doc_id are left out, as they have no place in the order. Repeated ids are
    each written, ordered by text.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        words, parts, lengths, keys = known_words(tokenizer_file), [], [0], []
        kind = "<u2" if max(word_encoder(tokenizer_file).tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
        for batch in batches:
            ids, ends = words.ids(batch.column("text"))
            lengths += (np.diff(ends) + 1).tolist()
            parts.append(np.insert(ids.astype(kind), ends[1:], end_id).tobytes())
            keys += batch.column("doc_id").to_pylist()
        if keys:
            shard, offsets = TaskContext.get().partitionId(), np.cumsum(lengths)
            _write(f"{folder}/ids-{shard:06d}.bin", b"".join(parts))
            _write(f"{folder}/offsets-{shard:06d}.bin", offsets.astype("<u8").tobytes())
            _write(f"{folder}/docs-{shard:06d}.bin", np.array(keys, "<i8").tobytes())
            yield {"shard": [shard], "n_docs": [len(keys)], "n_tokens": [int(offsets[-1])]}

    placed = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = saved(map_rows(placed, write, "shard int, n_docs long, n_tokens long"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one small row per shard
    return shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(shards: DataFrame, folder: str) -> DataFrame:
    """One row per stored document: doc_id, start, n_tokens and ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for shard, base in zip(batch.column("shard").to_pylist(), batch.column("base").to_pylist(), strict=True):
                raw, offsets, docs = (_read(f"{folder}/{name}-{shard:06d}.bin", kind) for name, kind in (("ids", "u1"), ("offsets", "<u8"), ("docs", "<i8")))
                offsets = np.asarray(offsets).astype(np.int64)
                ids = raw.view("<u2" if len(raw) == 2 * offsets[-1] else "<u4")
                spans = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
                yield {"doc_id": np.array(docs), "start": base + offsets[:-1], "n_tokens": np.diff(offsets), "ids_crc32": [crc32(ids[a:b].astype("<u4")) for a, b in spans]}

    return map_rows(shards.select("shard", "base").repartition("shard"), read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    folder = f"{shared_dir(spark)}/token-files-{uuid.uuid4().hex}"
    shards = write_token_files(read_documents(spark, location), folder, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return read_token_files(shards, folder)
