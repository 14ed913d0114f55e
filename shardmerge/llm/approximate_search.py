"""Approximate top-k inner-product search by multiprobe p-stable hashing.

Each table hashes a vector to a bucket with several random projections, cut
into slots of equal width. Projections of similar vectors differ by a normal
amount (the normal distribution is 2-stable), so for every query the chance
that a near neighbour lies in a bucket is known. A query visits its own bucket
and the perturbed ones around it, likeliest first, until the tables together
hold a neighbour with the wanted chance. Rows of the visited buckets are
compared exactly, and the tables' finds are merged.

Buckets are dealt to cells of bounded size, which Spark spreads over its
tasks; a query travels only to cells that hold a bucket it visits. A task keeps
one cell in memory while the queries stream past it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shardmerge.llm.frames import map_rows, saved

TABLES = 4
FUNCTIONS = 10  # projections that make up a bucket's code
WIDTH = 2.5  # of a slot, in standard deviations of a projection
CHANCE = 0.95  # that at least one table shows a query its k-th neighbour
PROBE_QUERIES = 64  # queries whose k-th neighbour is measured exactly, to fit the chances
CELL_ROWS = 50_000
SLOTS = 8  # the outermost ones are open-ended
CHUNK = 1 << 14  # rows compared at once

_cdf = np.vectorize(lambda z: 0.5 * math.erfc(-z / math.sqrt(2)), otypes=[float])


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of doubles as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class StableHashes:
    """The hash functions of all tables, the same in every task.

    Vectors are first put on the unit sphere, by one more coordinate that makes
    up for a length below ``longest``; distances then order rows as inner
    products do.
    """

    def __init__(self, size: int, longest: float, similarity: float, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(size=(TABLES, FUNCTIONS, size + 1))
        self.offsets = rng.uniform(0, WIDTH, (TABLES, FUNCTIONS))
        self.longest, self.similarity = longest, min(max(similarity, 0.0), 0.999)
        self.share = 1 - (1 - CHANCE) ** (1 / TABLES)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket code of each vector in each table."""
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(1)))
        placed = np.einsum("tfd,nd->ntf", self.directions, np.column_stack([scaled, rest]))
        slots = np.clip(np.floor((placed + self.offsets) / WIDTH) + SLOTS // 2, 0, SLOTS - 1).astype(np.int64)
        return slots @ SLOTS ** np.arange(FUNCTIONS)

    def probes(self, query: np.ndarray) -> list[np.ndarray]:
        """For each table, the buckets to visit, in descending order of success."""
        own = self.directions[:, :, :-1] @ (query / np.linalg.norm(query))
        edges = (np.arange(1, SLOTS) - SLOTS // 2) * WIDTH - self.offsets[:, :, None]
        below = _cdf((edges - self.similarity * own[:, :, None]) / math.sqrt(1 - self.similarity**2))
        chances = np.diff(below, axis=2, prepend=0, append=1)
        return [self._likeliest(table) for table in chances]

    def _likeliest(self, chances: np.ndarray) -> np.ndarray:
        best = np.append(np.cumprod(chances.max(1)[::-1])[::-1][1:], 1)  # of the functions still to come
        least = 2.0**-8 * chances.max(1).prod()
        while True:
            codes, likely = np.zeros(1, np.int64), np.ones(1)
            for k, slots in enumerate(chances):
                grown = np.multiply.outer(likely, slots)
                at = np.nonzero(grown * best[k] >= least)
                codes, likely = codes[at[0]] + at[1] * SLOTS**k, grown[at]
            order = np.argsort(-likely, kind="stable")
            reached = np.cumsum(likely[order])
            if reached[-1] >= self.share or least == 0:
                return codes[order[: np.searchsorted(reached, self.share) + 1]]
            least = least / 8 if least > 1e-300 else 0.0


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k greatest scores and their ids; ties go to the lesser id."""
    if len(ids) > k:
        near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


class Cell:
    """Vectors sorted by bucket."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray) -> None:
        order = np.argsort(codes, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.codes, self.starts = np.unique(codes[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(ids))

    def search(self, query: np.ndarray, own_id: int, visited: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.codes, visited), len(self.codes) - 1)
        at = at[self.codes[at] == visited]
        sizes = self.ends[at] - self.starts[at]
        rows = np.repeat(self.starts[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for i in range(0, len(rows), CHUNK):
            part = rows[i : i + CHUNK]
            part = part[self.ids[part] != own_id]
            # a sum per row, not a matrix product: equal vectors must get equal scores
            found = np.einsum("nd,d->n", self.vectors[part], query)
            ids, scores = _best(np.append(ids, self.ids[part]), np.append(scores, found), k)
        return ids, scores


def _search_cells(k: int):
    """Reads cells one after another: first their vectors, then the queries that visit them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        key, held, cell = None, [], None
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy() for c in ("table", "cell", "part")])
            asks, ids, vectors = (batch.column(c) for c in ("asks", "id", "vector"))
            asks, ids, vectors = asks.to_numpy(zero_copy_only=False), ids.to_numpy(), _matrix(vectors)
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(1) | (asks[1:] != asks[:-1])) + 1
            found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(ids)], strict=True):
                if tuple(keys[a]) != key:
                    key, held, cell = tuple(keys[a]), [], None
                codes = batch.column("codes").slice(a, b - a)
                if not asks[a]:
                    held.append((ids[a:b], vectors[a:b], codes.flatten().to_numpy()))
                    continue
                if cell is None and held:
                    cell, held = Cell(*(np.concatenate(x) for x in zip(*held, strict=True))), []
                for i in range(a, b if cell else a):
                    near, scores = cell.search(vectors[i], ids[i], codes[i - a].values.to_numpy(), k)
                    found["query_id"].append(np.full(len(near), ids[i]))
                    found["vec_id"].append(near)
                    found["score"].append(scores)
            if found["score"]:
                yield {name: np.concatenate(parts) for name, parts in found.items()}

    return run


def _kth_similarity(base: DataFrame, queries: DataFrame, k: int, longest: float) -> float:
    """The middle similarity of a query and its k-th neighbour, from a few queries and all rows."""
    asked = queries.orderBy(F.xxhash64("id"), "id").limit(PROBE_QUERIES).collect()
    ids, vectors = np.array([r["id"] for r in asked]), np.array([r["vector"] for r in asked])
    vectors /= longest * np.linalg.norm(vectors, axis=1)[:, None]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        best = np.full((len(ids), 0), -np.inf)
        for batch in batches:
            scores = vectors @ _matrix(batch.column("vector")).T
            scores[ids[:, None] == batch.column("id").to_numpy()] = -np.inf
            best = -np.sort(-np.hstack([best, scores]), axis=1)[:, :k]
        yield {"query": np.repeat(np.arange(len(ids)), best.shape[1]), "score": best.ravel()}

    found = map_rows(base, scan, "query int, score double").where(F.col("score") > float("-inf"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))).where(F.col("rank") <= k)
    return ranked.groupBy("query").agg(F.min("score").alias("kth")).agg(F.median("kth")).first()[0] or 0.0


def usable_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that can be compared.

    Left out are rows without an id and vectors that are null, empty, all zero,
    or hold null or non-finite components. An id that repeats counts once, with
    the least of its vectors.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = df.select(F.col(id_column).cast("long").alias("id"), x.alias("vector")).where(F.col("id").isNotNull() & finite & F.exists(x, lambda v: v != 0))
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def approximate_top_k(vectors: DataFrame, asks: Column, k: int) -> DataFrame:
    """The ``k`` rows found with the greatest inner product, for every row that ``asks`` marks.

    ``vectors`` comes from :func:`usable_vectors`; vectors of different lengths
    are searched apart. Returns query_id, rank (from 1), vec_id and score (the
    inner product in double precision), ties to the lesser id. A query never
    finds itself. A table with at most ``k`` rows besides the query, or one
    whose rows all lie in visited buckets, is searched in full; else a true
    neighbour is missed with a chance of about 1 - ``CHANCE``.
    """
    vectors = saved(vectors)
    sizes = [r[0] for r in vectors.select(F.size("vector")).distinct().orderBy(F.size("vector")).collect()]
    found = None
    for size in sizes:
        part = _search(vectors.where(F.size("vector") == size), asks, size, k)
        found = part if found is None else found.union(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return found


def _search(base: DataFrame, asks: Column, size: int, k: int) -> DataFrame:
    queries = base.where(asks)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows, longest = base.agg(F.count("*"), F.max(length)).first()
    hashes = StableHashes(size, longest, _kth_similarity(base, queries, k, longest))
    cells = rows // CELL_ROWS + 1
    fields = "table int, cell long, asks boolean, id long, vector array<double>, codes array<long>"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            codes = hashes.buckets(_matrix(batch.column("vector")))
            for t in range(TABLES):
                own = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32), codes[:, t])
                yield {"table": np.full(len(codes), t), "cell": codes[:, t] % cells, "asks": [False] * len(codes), "id": batch.column("id"), "vector": batch.column("vector"), "codes": own}

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            sent = [
                (t, cell, i, codes[codes % cells == cell])
                for i, query in enumerate(_matrix(batch.column("vector")))
                for t, codes in enumerate(hashes.probes(query))
                for cell in np.unique(codes % cells).tolist()
            ]
            table, cell, row, codes = zip(*sent, strict=True) if sent else ([], [], [], [])
            row = pa.array(row, pa.int64())
            yield {"table": table, "cell": cell, "asks": [True] * len(row), "id": batch.column("id").take(row), "vector": batch.column("vector").take(row), "codes": codes}

    dealt = map_rows(base, deal, fields)
    parts = dealt.groupBy("table", "cell").agg(F.ceil(F.count("*") / CELL_ROWS).alias("parts"))
    held = dealt.join(parts, ["table", "cell"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    asked = map_rows(queries, ask, fields).join(parts, ["table", "cell"]).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    keys = ["table", "cell", "part"]
    placed = held.unionByName(asked).drop("parts").repartition(*keys).sortWithinPartitions(*keys, "asks")
    near = map_rows(placed, _search_cells(k), "query_id long, vec_id long, score double").distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The twenty nearest rows found for every twentieth embedding."""
    vectors = usable_vectors(spark.read.parquet(f"{location}/embeddings.parquet"), "vec_id", "embedding")
    return approximate_top_k(vectors, F.col("id") % 20 == 0, 20)
