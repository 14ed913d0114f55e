"""Mixing sources to target weights by iterative proportional fitting.

The tokens of a corpus are counted by source, language and topic. Raking then
scales the cells in turn until the weighted tokens meet the wanted share of
every source, every language and every topic. Documents are sampled with
probabilities in proportion to their cell's weight.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardmerge.llm.frames import read_documents

FLATTEN = 0.7  # targets are the present shares to this power: small parts gain, large ones lose
KEEP = 0.5  # share of the tokens to sample
ROUNDS = 100
TOLERANCE = 1e-6
MAX_CELLS = 1_000_000

#: Topics by what a text mentions; the first match counts.
TOPICS = {"rights": r"(?i)licen[sc]e|copyright|all rights reserved", "contact": r"[\w.+-]+@\w+\.\w|\+\d[\d ()-]{7,}", "table": r" \| "}


def topic() -> Column:
    """The topic of the column text; ``prose`` if no pattern matches."""
    found = F.lit("prose")
    for name, pattern in reversed(TOPICS.items()):
        found = F.when(F.col("text").rlike(pattern), name).otherwise(found)
    return found


def rake(tokens: np.ndarray, members: list[np.ndarray], targets: list[np.ndarray]) -> np.ndarray:
    """Weights for which the cells' tokens meet every marginal's target shares."""
    weights, total = np.ones(len(tokens)), float(tokens.sum())
    for _ in range(ROUNDS if total else 0):
        off = 0.0
        for member, target in zip(members, targets, strict=True):
            now = np.bincount(member, tokens * weights, len(target)) / total
            factor = np.divide(target, now, out=np.ones_like(now), where=now > 0)
            weights = weights * factor[member]
            off = max(off, float(np.abs(now - target).max()))
        if off < TOLERANCE:
            break
    return weights


def _targets(cells: pd.DataFrame, column: str, wanted: dict[str, float] | None) -> tuple[np.ndarray, np.ndarray]:
    member, names = pd.factorize(cells[column], sort=True)
    share = np.bincount(member, cells["tokens"], len(names)) ** FLATTEN
    if wanted is not None:
        share = np.array([wanted.get(n, 0.0) for n in names], float)
    return member, share / share.sum() if share.sum() else share


def mixing_weights(docs: DataFrame, by: dict[str, Column], targets: dict[str, dict[str, float]] | None = None, keep: float = KEEP) -> DataFrame:
    """Add the struct ``mix``: n_tokens, weight, probability and sampled.

    ``by`` names the marginals and gives their columns; a null value is a value
    of its own, written as the empty text. ``targets`` holds wanted shares by
    marginal and value; a marginal without an entry gets flattened shares.
    ``keep`` is the share of all tokens to expect in the sample. A probability
    never exceeds 1, so a part that is too small to meet its target is taken
    whole. The draw is a hash of text and id: it is the same in every run.

    Only the table of cells, one row per combination of values, comes to the
    driver. More than ``MAX_CELLS`` combinations raise an error; such a marginal
    needs coarser values.
    """
    names = list(by)
    columns = [F.coalesce(c.cast("string"), F.lit("")).alias(f"_{n}") for n, c in by.items()]
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    counted = docs.select(row, tokens.alias("_tokens"), *columns)
    keys = [f"_{n}" for n in names]
    cells = counted.groupBy(*keys).agg(F.sum("_tokens").alias("tokens")).orderBy(*keys).limit(MAX_CELLS + 1).toPandas()
    if len(cells) > MAX_CELLS:
        raise ValueError(f"over {MAX_CELLS} combinations of {', '.join(names)}: use coarser values")
    members, shares = zip(*(_targets(cells, f"_{n}", (targets or {}).get(n)) for n in names), strict=True)
    counts = cells["tokens"].to_numpy(float)
    cells["_weight"] = rake(counts, list(members), list(shares))
    cells["_chance"] = calibrated(cells["_weight"].to_numpy(), counts, keep)
    spark = docs.sparkSession
    table = spark.createDataFrame(pa.Table.from_pandas(cells.drop(columns="tokens"), preserve_index=False), ", ".join([*(f"{k} string" for k in keys), "_weight double", "_chance double"]))
    draw = F.pmod(F.xxhash64("_row.text", "_row.doc_id"), F.lit(1 << 30)) / float(1 << 30)
    mixed = counted.join(F.broadcast(table), keys)  # at most MAX_CELLS rows
    kept = [F.col(f"_row.`{c}`") for c in docs.columns if c.lower() != "mix"]
    return mixed.select(*kept, F.struct(F.col("_tokens").alias("n_tokens"), *[F.col(k).alias(n) for k, n in zip(keys, names, strict=True)], F.col("_weight").alias("weight"), F.col("_chance").alias("probability"), (draw < F.col("_chance")).alias("sampled")).alias("mix"))


def calibrated(weights: np.ndarray, tokens: np.ndarray, keep: float) -> np.ndarray:
    """Probabilities in proportion to the weights, up to 1, that keep the wanted share."""
    low, high = 0.0, 1.0 / max(float(weights[weights > 0].min(initial=1.0)), 1e-12)
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if (tokens * np.minimum(1, middle * weights)).sum() < keep * tokens.sum() else (low, middle)
    return np.minimum(1.0, high * weights)


def standard_mix(docs: DataFrame, keep: float = KEEP) -> DataFrame:
    """Mix by source, language and topic with flattened shares."""
    return mixing_weights(docs, {"source": F.col("source"), "lang": F.col("lang"), "topic": topic()}, keep=keep)


def mixture_sample(spark: SparkSession, location: str) -> DataFrame:
    """Mixing weight, probability and draw of every document."""
    return standard_mix(read_documents(spark, location)).select("doc_id", "mix.*")
