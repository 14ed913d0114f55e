"""Exact top-k inner-product search with a KD-tree per shard.

Vectors are dealt into shards. In each, median splits build a KD-tree whose
nodes keep tight bounding boxes. A query visits nodes in order of the greatest
inner product its box allows and stops when no box can beat the k-th best
found. That k-th score is first taken from one shard and then handed to all
others, so most of their boxes are never opened.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 10_000
QUERY_ROWS = 5_000  # queries searched in one task
LEAF = 128


class KdTree:
    """Boxes and leaves over integer vectors, ordered by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        # products of doubles are exact below 2**53; greater values need integers
        self.exact = self.vectors.astype(float) if self._bound(self.vectors) < 2**26 else self.vectors
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        self.below: list[tuple[int, int] | np.ndarray] = []
        self.root = self._build(np.arange(len(ids))) if len(ids) else -1
        self.boxes = (np.array(self.low, float), np.array(self.high, float)) if len(ids) else None

    @staticmethod
    def _bound(vectors: np.ndarray) -> float:
        return float(np.sqrt(np.square(vectors.astype(float)).sum(1)).max(initial=0))

    def _build(self, rows: np.ndarray) -> int:
        own = self.vectors[rows]
        node = len(self.below)
        self.low.append(own.min(0))
        self.high.append(own.max(0))
        self.below.append(np.sort(rows))
        if len(rows) > LEAF:
            axis = int((self.high[node].astype(float) - self.low[node]).argmax())
            half = np.argpartition(own[:, axis], len(rows) // 2)  # equal values may go to either side
            self.below[node] = (self._build(rows[half[: len(rows) // 2]]), self._build(rows[half[len(rows) // 2 :]]))
        return node

    def search(self, query: np.ndarray, query_id: int, k: int, least: float) -> list[tuple[int, int]]:
        """The k best (score, -id) pairs that score at least ``least``, without ``query_id``."""
        if self.root < 0:
            return []
        q = query.astype(float)
        allowed = np.maximum(self.boxes[0] * q, self.boxes[1] * q).sum(1)
        allowed += 1e-9 * np.abs(allowed) + 1e-6  # above any rounding
        exact = q if self.exact.dtype == float and np.sqrt((q * q).sum()) < 2**26 else query
        vectors = self.exact if exact is q else self.vectors
        best: list[tuple[int, int]] = []
        waiting = [(-allowed[self.root], self.root)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < (max(least, best[0][0]) if len(best) == k else least):
                break
            below = self.below[node]
            if isinstance(below, tuple):
                for child in below:
                    heapq.heappush(waiting, (-allowed[child], child))
                continue
            scores = (vectors[below] @ exact).astype(np.int64)
            floor = max(least, best[0][0]) if len(best) == k else least
            for i in np.flatnonzero(scores >= floor).tolist():
                found = (int(scores[i]), -int(self.ids[below[i]]))
                if -found[1] == query_id:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return sorted(best, reverse=True)


def _search_shard(k: int):
    def run(base: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(base) and len(queries):
            tree = KdTree(base["id"].to_numpy(), np.array(base["vector"].tolist(), np.int64))
            for i, vector, least in zip(queries["id"].tolist(), queries["vector"], queries["least"].tolist(), strict=True):
                found += [(i, -other, score) for score, other in tree.search(np.asarray(vector, np.int64), i, k, least)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return run


def top_k(base: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k vectors with the greatest inner product with each query.

    Both tables hold ``id`` (long) and ``vector`` (array of integers). Only
    vectors of equal length are compared, and a query never finds its own id.
    Ties go to the lesser id. Returns query_id, rank (from 1), vec_id, score;
    a query has fewer than k rows only if there are fewer other vectors.
    """
    shards = base.count() // SHARD_ROWS + 1
    blocks = queries.count() // QUERY_ROWS + 1
    keys = ["length", "shard", "block"]
    sized = lambda df: df.select(F.col("id").alias("id"), F.col("vector").alias("vector"), F.size("vector").cast("long").alias("length"))
    dealt = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n))
    held = sized(base).withColumn("shard", dealt(shards, 1)).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    asked = sized(queries).withColumn("block", dealt(blocks, 2))

    def search(asked: DataFrame) -> DataFrame:
        # columns apart from those of held, with keys of the same type, so that equal keys meet
        asked = asked.select("id", "vector", "least", *[F.col(c).cast("long") for c in keys]).toDF("id", "vector", "least", *keys)
        return held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(_search_shard(k), "query_id long, vec_id long, score long")

    home = dealt(shards, 3)
    first = search(asked.withColumn("shard", home).withColumn("least", F.lit(float("-inf"))))
    kth = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("kth"))
    shard = F.explode(F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("home")))
    rest = asked.withColumn("home", home).withColumn("shard", shard).join(kth, F.col("id") == F.col("query_id"), "left")
    found = first.union(search(rest.withColumn("least", F.coalesce("kth", F.lit(float("-inf")))).select("id", "vector", "least", *keys)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def integer_vectors(vector: Column) -> Column:
    """Each component x as floor(256 x); null for vectors with null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("long")))


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = spark.read.parquet(f"{location}/embeddings.parquet").select(F.col("vec_id").alias("id"), integer_vectors(F.col("embedding")).alias("vector"))
    vectors = vectors.where("id IS NOT NULL AND vector IS NOT NULL")
    return top_k(vectors, vectors.where("id % 50 = 0"), 5)
