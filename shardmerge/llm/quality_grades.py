"""Expected quality grades by ordinal regression on hashed text.

A cumulative-link model gives every document one score, the mean of weights
that its words and word shapes hash to. Ordered thresholds cut the scores into
grades, so P(grade > k) = sigmoid(score - threshold k). All grades share the
weights; only the thresholds differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardmerge.llm.frames import add_struct, map_rows, read_documents, saved
from shardmerge.llm.words import encoded, word_hashes

BITS = 17  # log2 of the number of hashed weights
MAX_RATED = 8_000  # rated documents used to fit the model
STEPS = 80
SCALE = 10.0

#: Letters become a or A and digits 0, which leaves a word's length, case and symbols.
SHAPES = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256))


def feature_slots(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Slots of a text's words, its word shapes and its immediate repetitions."""
    raw = [encoded(t) for t in texts]
    shift = np.uint64(64 - BITS)
    for words, shapes in zip(word_hashes(raw), word_hashes([r.translate(SHAPES) for r in raw], fold_case=False), strict=True):
        echoes = np.full(int((words[1:] == words[:-1]).sum()), 1, np.int64)
        yield np.concatenate([(words >> shift).astype(np.int64), ((shapes ^ np.uint64(1 << 63)) >> shift).astype(np.int64), echoes])


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, slots: list[np.ndarray]) -> np.ndarray:
        """P(grade > k) for each text and each k."""
        scores = np.array([self.weights[s].mean() * SCALE if len(s) else 0.0 for s in slots])
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -30, 30)))


def fit_ordinal(slots: list[np.ndarray], grades: np.ndarray, top: int) -> OrdinalModel:
    """Fit weights and thresholds for grades 0 to ``top`` with Adam steps."""
    sizes = np.array([len(s) for s in slots])
    slots, grades, sizes = [s for s in slots if len(s)], grades[sizes > 0], sizes[sizes > 0]
    share = [(np.sum(grades > k) + 1) / (len(grades) + 2) for k in range(top)]
    cuts = np.log(1 / np.array(share) - 1)
    cuts = np.maximum.accumulate(cuts + np.arange(top) * 1e-3)
    weights = np.zeros(1 << BITS)
    if not len(slots):
        return OrdinalModel(weights, cuts)
    flat, starts = np.concatenate(slots), np.cumsum(sizes) - sizes
    above = grades[:, None] > np.arange(top)[None, :]
    # thresholds are a first value and positive gaps, which keeps them in order
    shape = np.concatenate([cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-3))])
    mean, square = np.zeros(len(weights) + top), np.zeros(len(weights) + top)
    for step in range(1, STEPS + 1):
        cuts = np.cumsum(np.concatenate([shape[:1], np.exp(shape[1:])]))
        scores = np.add.reduceat(weights[flat], starts) / sizes * SCALE
        error = 1 / (1 + np.exp(np.clip(cuts[None, :] - scores[:, None], -30, 30))) - above
        slope = np.bincount(flat, np.repeat(error.sum(1) / sizes * SCALE, sizes), len(weights)) / len(grades) + 1e-6 * weights
        later = np.cumsum(-error.mean(0)[::-1])[::-1]  # a gap moves all thresholds after it
        gradient = np.concatenate([slope, later * np.concatenate([[1.0], np.exp(shape[1:])])])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
        weights -= move[: len(weights)]
        shape -= move[len(weights) :]
    return OrdinalModel(weights, np.cumsum(np.concatenate([shape[:1], np.exp(shape[1:])])))


def train_grades(docs: DataFrame, ratings: DataFrame, max_rated: int = MAX_RATED) -> OrdinalModel:
    """Fit the model on at most ``max_rated`` rated documents, chosen by a hash of the id.

    ``ratings`` has doc_id and grade (0, 1, ...); null grades are left out, and
    of several grades of a document the least counts.
    """
    chosen = ratings.where("grade >= 0 AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    chosen = saved(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rated))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            slots = [s.astype(np.int32).tobytes() for s in feature_slots(batch.column("text").to_pylist())]
            yield {"doc_id": batch.column("doc_id"), "grade": batch.column("grade"), "slots": slots}

    rows = map_rows(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), features, "doc_id long, grade int, slots binary").toPandas().sort_values("doc_id")
    grades = rows["grade"].to_numpy(np.int64)
    return fit_ordinal([np.frombuffer(s, np.int32) for s in rows["slots"]], grades, max(1, int(grades.max(initial=1))))


def grade_documents(docs: DataFrame, model: OrdinalModel, least: int = 1, name: str = "grade") -> DataFrame:
    """Add the struct ``name``: expected (grade), tail (P(grade >= least)) and kept.

    A document is kept if its tail probability is at least one half. A null or
    empty text scores 0, the middle of the scale. All other columns pass through.
    """

    def grade(slices: Iterator[pa.StructArray]) -> Iterator[dict]:
        for rows in slices:
            tails = model.tails(list(feature_slots(rows.field("text").to_pylist())))
            yield {"expected": tails.sum(1), "tail": tails[:, least - 1], "kept": tails[:, least - 1] >= 0.5}

    return add_struct(docs, name, grade, "expected double, tail double, kept boolean")


def document_grades(spark: SparkSession, location: str) -> DataFrame:
    """Expected grade of every document: 0 poor, 1 good but toxic, 2 good."""
    docs = read_documents(spark, location).select("doc_id", "text")
    labels = spark.read.parquet(f"{location}/labels.parquet")
    ratings = labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, 2 - F.coalesce("toxic", F.lit(0))).alias("grade"))
    graded = grade_documents(docs, train_grades(docs, ratings))
    return graded.select("doc_id", F.col("grade.expected").alias("expected_grade"), F.col("grade.tail").alias("tail_probability"), "grade.kept")
