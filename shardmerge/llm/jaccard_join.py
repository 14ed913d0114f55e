"""Exact Jaccard similarity join on word shingles, with signature trees.

1. Documents with equal shingle sets are one class; a class has one
   representative from here on.
2. The values that shingles can have are split into groups. Sets that link differ
   in so few shingles that they are equal in at least one group, and what a set
   holds in a group makes a key. Documents with a common key are put into one
   block. A passage that many documents have in common fills few groups, so it
   seldom makes equal keys. Nothing about the whole corpus has to be known.
3. Inside a block, a signature tree finds the pairs that link. Its nodes hold
   OR-combined bitmaps and size ranges of the sets below; two nodes are
   compared further only if sets under them could overlap enough.

A large block is split into tiles. Each tile is compared with itself and with a
few documents that all tiles get, which connects a group of near copies at a
cost that grows with its size. Only documents left outside the block's main
group are then compared with every tile. No pair is left out at any step, but for
a chance of 1e-13 that two sets just similar enough have no key in common.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardmerge.llm.components import connected_components
from shardmerge.llm.frames import map_rows, read_documents, saved
from shardmerge.llm.words import encoded, mix, shingle_set, word_hashes

SURE = 30  # minus the natural logarithm of the chance that linked sets share no key
EQUAL = 0.7  # allows for groups that hold too little to make a key
CLASS_RATIO = 1.6  # sizes of one class differ by this factor at most
TILE = 1000  # documents of a large block compared in one task
HUBS = 8  # documents of a large block that all its tiles get
BITMAP_WORDS = 32  # 64-bit words of a set's bitmap
LEAF = 64
BROADCAST_ROWS = 500_000
BROADCAST_KEYS = 1_000_000  # shared shingles, of 16 bytes each


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``width`` words link at ``percent`` per cent Jaccard or more."""

    width: int = 5
    percent: int = 80

    def links(self, overlap: int, a: int, b: int) -> bool:
        return 100 * overlap >= self.percent * (a + b - overlap)

    def least_overlap(self, total: int) -> int:
        """Least overlap of two linked sets whose sizes add up to ``total``."""
        return -(-self.percent * total // (100 + self.percent))


@cache
def _splits(size: int, percent: int) -> list[tuple[int, int, int]]:
    """How to split a set of ``size`` shingles: groups, bins in a group, repetitions.

    There is one split for each class of sizes that the larger of two linked sets
    can have, so both sets use it. A group has about one shingle for each of its
    bins, more in large sets, which have a fixed number of groups. Small sets have
    few groups and are split repeatedly.
    """
    share = percent / 100
    if share == 1:
        return []  # only equal sets link
    bins = max(1, int(math.log(0.4) / math.log(share)))
    enough = math.ceil(SURE / -math.log1p(-EQUAL * share**bins))
    own, largest = (math.floor(math.log(n) / math.log(CLASS_RATIO)) for n in (size, max(size, size * 100 // percent)))
    counts = {max(2, min(enough, round(CLASS_RATIO ** (k + 1) / bins))) for k in range(own, largest + 1)}
    return [(n, bins, -(-enough // n)) for n in sorted(counts)]


def routing_keys(shingles: np.ndarray, like: Similarity) -> np.ndarray:
    """Keys of a set, at least one of which each set that links with it shares.

    A key is made of the least shingle in each bin of a group. Groups in which
    fewer than half of the bins hold any are passed over, as unrelated sets could
    be equal there.
    """
    keys = [np.empty(0, np.uint64)]
    for groups, bins, times in _splits(len(shingles), like.percent) if len(shingles) else []:
        spread = np.arange(times, dtype=np.uint64)[:, None]
        values = shingles[None] if times == 1 else np.sort(mix(shingles + spread), 1)
        at = (((values >> np.uint64(32)) * np.uint64(groups * bins) >> np.uint64(32)) + spread * np.uint64(groups * bins)).ravel()
        least = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        group = at[least] // np.uint64(bins)
        start = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        full = 2 * np.diff(start, append=len(least)) >= bins
        content = np.add.reduceat(mix(values.ravel()[least]), start)
        keys.append(mix(content ^ mix(group[start] + np.uint64((groups << 20) + 1)))[full])
    return np.concatenate(keys)


class SignatureTree:
    """Binary tree over sets; each node has the OR of bitmaps and the range of sizes."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        first = np.array([s[0] for s in sets], np.uint64)
        sizes = np.array([len(s) for s in sets])
        self.order = np.lexsort((sizes, first))  # sets with the same least shingle are often alike
        self.sets = [sets[i] for i in self.order]
        self.sizes = sizes[self.order]
        self.bits = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
        for row, s in zip(self.bits, self.sets, strict=True):
            bit = s % np.uint64(64 * BITMAP_WORDS)
            np.bitwise_or.at(row, (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
        #: Shingles that share a bit with another one of their set.
        self.hidden = self.sizes - np.bitwise_count(self.bits).sum(1)
        self.nodes: dict[tuple[int, int], tuple] = {}

    def node(self, a: int, b: int) -> tuple:
        if (a, b) not in self.nodes:
            own = self.sizes[a:b]
            self.nodes[a, b] = np.bitwise_or.reduce(self.bits[a:b], 0), int(own.min()), int(own.max()), int(self.hidden[a:b].max())
        return self.nodes[a, b]

    def components(self, like: Similarity, known: np.ndarray) -> np.ndarray:
        """A label for each set, equal for sets that links connect.

        Sets with the same label in ``known`` count as connected from the start.
        """
        label = known[self.order]
        waiting = [((0, len(self.sets)), (0, len(self.sets)))]
        while waiting:
            one, two = waiting.pop()
            if not self._may_link(self.node(*one), self.node(*two), like):
                continue
            both = np.concatenate([label[slice(*one)], label[slice(*two)]])
            if both.min() == both.max():
                continue  # all of them are connected already
            parts = [[(a, b)] if b - a <= LEAF else [(a, (a + b) // 2), ((a + b) // 2, b)] for a, b in (one, two)]
            if len(parts[0]) == len(parts[1]) == 1:
                self._compare(one, two, like, label)
            else:
                waiting += [(p, q) for p in parts[0] for q in parts[1] if p <= q or one != two]
        out = np.empty_like(label)
        out[self.order] = label
        return out

    def _may_link(self, one: tuple, two: tuple, like: Similarity) -> bool:
        if 100 * one[2] < like.percent * two[1] or 100 * two[2] < like.percent * one[1]:
            return False
        most = int(np.bitwise_count(one[0] & two[0]).sum()) + min(one[3], two[3])
        return most >= like.least_overlap(one[1] + two[1])

    def _compare(self, one: tuple, two: tuple, like: Similarity, label: np.ndarray) -> None:
        p, q = slice(*one), slice(*two)
        most = np.bitwise_count(self.bits[p, None] & self.bits[None, q]).sum(2, dtype=np.int32)
        most = most + np.minimum(self.hidden[p, None], self.hidden[None, q])
        need = -(-like.percent * (self.sizes[p, None] + self.sizes[None, q]) // (100 + like.percent))
        near = (most >= need) & (label[p, None] != label[None, q])
        for i, j in (np.argwhere(np.triu(near, 1) if one == two else near) + [one[0], two[0]]).tolist():
            if label[i] == label[j]:
                continue
            small, large = sorted((self.sets[i], self.sets[j]), key=len)
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            if like.links(int((large[at] == small).sum()), len(small), len(large)):
                label[label == label[j]] = label[i]


def _shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    return [shingle_set(h, width) for h in word_hashes([encoded(t) for t in texts])]


def _describe(like: Similarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            sets = _shingle_sets(batch.column("text").to_pylist(), like.width)
            keys = [routing_keys(s, like).view(np.int64) for s in sets]
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            yield {
                "doc_id": batch.column("doc_id"),
                "n_shingles": [len(s) for s in sets],
                "print_a": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                "print_b": np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                "keys": pa.ListArray.from_arrays(ends, np.concatenate([*keys, np.empty(0, np.int64)]), type=pa.list_(pa.field("element", pa.int64()))),
            }

    return run


def _link_tile(like: Similarity):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = pd.Series(_shingle_sets(rows["text"].tolist(), like.width), rows.index, dtype=object)
        found = []
        for _, block in rows.groupby("block"):
            _, known = np.unique(block["known"], return_inverse=True)
            label = SignatureTree([sets[i] for i in block.index]).components(like, known)
            found.append(pd.DataFrame({"u": block["doc_id"], "v": block["doc_id"].groupby(label).transform("min")}))
        out = pd.concat(found)
        return out[out["u"] != out["v"]]

    return run


def near_copy_classes(docs: DataFrame, like: Similarity) -> DataFrame:
    """The class of each document: doc_id, n_shingles, component_id.

    ``component_id`` is the least doc_id that links reach, the document's own
    included. A document without words has no shingles and is linked with
    nothing. Rows without doc_id are left out; rows that repeat a doc_id are
    returned once each and count as linked with one another if their texts are.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    described = saved(map_rows(docs, _describe(like), "doc_id long, n_shingles long, print_a long, print_b long, keys array<long>"))
    total, n_keys = described.agg(F.count("*"), F.coalesce(F.sum(F.size("keys")), F.lit(0))).first()
    alike = ["n_shingles", "print_a", "print_b"]
    filled = described.where("n_shingles > 0")
    copied = saved(filled.groupBy(*alike).agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("last")).where("least < last").drop("last"), total)
    copied = F.broadcast(copied) if copied.count() <= BROADCAST_ROWS else copied
    keys = filled.groupBy(*alike).agg(F.min("doc_id").alias("u"), F.first("keys").alias("keys")).select("u", F.explode("keys").alias("key"))
    leaders = saved(keys.groupBy("key").agg(F.min("u").alias("v"), F.max("u").alias("last")).where("v < last").select("key", "v"), n_keys)
    leaders = F.broadcast(leaders) if leaders.count() <= BROADCAST_KEYS else leaders
    blocks = connected_components(keys.join(leaders, "key").where("u <> v").select("u", "v").distinct(), n_keys)
    linked = connected_components(_links(docs, saved(blocks, total), like), total)
    members = described.select("doc_id", *alike).join(copied, alike, "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("first"))
    members = members.join(linked, F.col("first") == F.col("node"), "left")
    return members.select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))


def _links(docs: DataFrame, blocks: DataFrame, like: Similarity) -> DataFrame:
    """Edges that connect what links connect, from comparing the sets of each block."""
    total = blocks.count()
    sizes = blocks.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    nodes = saved(blocks.join(sizes, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("block"), "tiles"), total)
    hashed = F.xxhash64("doc_id")
    small = nodes.where("tiles = 1").select("doc_id", "block", F.pmod(F.xxhash64("block"), F.lit(total // (TILE // 4) + 1)).alias("a"), F.lit(-1).alias("b"))
    large = nodes.where("tiles > 1")
    own = large.select("doc_id", "block", F.col("block").alias("a"), F.pmod(hashed, "tiles").cast("int").alias("b"))
    hubs = large.groupBy("block", "tiles", F.pmod(hashed, F.lit(HUBS))).agg(F.min("doc_id").alias("doc_id"))
    hubs = hubs.select("doc_id", "block", F.col("block").alias("a"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("b"))
    alone = small.union(own.union(hubs).distinct()).withColumns({"c": F.lit(0), "known": F.col("doc_id")})
    edges = saved(_compared(docs, alone, like, total).distinct(), total)
    if large.isEmpty():
        return edges
    groups = connected_components(edges, total)
    large = saved(large.join(groups, F.col("doc_id") == F.col("node"), "left").select("doc_id", "block", "tiles", F.coalesce("component", "doc_id").alias("known")), total)
    main = large.groupBy("block", "known").count().groupBy("block").agg(F.max_by("known", "count").alias("main"), F.sum("count").alias("all"), F.max("count").alias("most"))
    open_blocks = main.where("all > most").select("block", "main", F.ceil((F.col("all") - F.col("most")) / TILE).cast("int").alias("rests"))
    large = large.join(open_blocks, "block")
    every = large.select("doc_id", "block", F.pmod(hashed, "tiles").cast("int").alias("b"), F.explode(F.sequence(F.lit(0), F.col("rests") - 1)).alias("c"), "known")
    rest = large.where("known <> main").select("doc_id", "block", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("b"), F.pmod(hashed, "rests").cast("int").alias("c"), "known")
    return edges.union(_compared(docs, every.union(rest).distinct().withColumn("a", F.col("block")), like, total))


def _compared(docs: DataFrame, placed: DataFrame, like: Similarity, most: int) -> DataFrame:
    """Edges between documents placed in the same task (a, b, c) and block."""
    placed = saved(placed, most)
    side = F.broadcast(placed) if placed.count() <= BROADCAST_ROWS else placed
    return docs.join(side, "doc_id").groupBy("a", "b", "c").applyInPandas(_link_tile(like), "u long, v long")


def drop_near_copies(docs: DataFrame, like: Similarity) -> DataFrame:
    """``docs`` with one document of each class, the one with the least doc_id.

    Rows without doc_id stay, and so do all rows of a surviving doc_id.
    """
    classes = near_copy_classes(docs, like)
    extra = saved(classes.groupBy("doc_id").agg(F.min("component_id").alias("least")).where("least < doc_id").select("doc_id"))
    return docs.join(F.broadcast(extra) if extra.count() <= BROADCAST_ROWS else extra, "doc_id", "left_anti").select(docs.columns)


def linked_documents(spark: SparkSession, location: str) -> DataFrame:
    """Classes of documents whose three-word shingles are at least 90 % alike."""
    return near_copy_classes(read_documents(spark, location), Similarity(width=3, percent=90))
