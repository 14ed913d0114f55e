"""Quality rules: repetition limits and robust multivariate outliers.

Every document gets a vector of text statistics. For each language and source
the minimum-covariance-determinant (MCD) estimate gives the centre and scatter
of the ordinary documents, whatever the junk beside them looks like. Documents
whose Mahalanobis distance from that centre is too great are rejected. Where a
source has too few ordinary documents for an estimate, that of its language is
used, or else that of all documents.

The estimate is found by concentration steps run as Spark aggregations over
all documents: compute every distance, keep the nearest share of each group,
take their mean and covariance, and repeat. A group of any size, even one that
holds most of the corpus, is therefore summed by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardmerge.llm.frames import add_struct, read_documents, saved
from shardmerge.llm.words import encoded, windows, word_hashes

SYMBOLS = b"#*$%&|<>"
MARKS = b"!?"
UPPER = bytes(range(65, 91))
SPACES = b"\t\n\x0b\x0c\r "

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: The transformed statistics, and the least standard deviation each is given,
#: so that one stray symbol in a very regular group is no outlier.
FEATURES = {"symbol_rate": 0.05, "capital_rate": 0.05, "mark_rate": 0.05, "echo_rate": 0.05, "repeat_rate": 0.2, "dup_line_rate": 0.2, "word_length": 0.08}
PRIOR_WORDS = 20  # rates of short texts are drawn towards 0 as if by so many further words

STEPS = 3
SUBSET = 0.75  # share of a group that the estimate is taken from
MIN_GROUP = 100  # least number of rows within the base rules that an estimate is taken from
BROADCAST_GROUPS = 20_000  # languages by sources whose estimates are sent to all tasks
CUT = 6.0  # standard normal quantile of the greatest distance kept


def _among(raw: bytes, characters: bytes) -> int:
    return len(raw) - len(raw.translate(None, characters))


def _repeated_words(hashes: np.ndarray, width: int = 5) -> int:
    """Words inside runs of ``width`` words that occur at least twice."""
    runs = windows(hashes, width)
    order = np.sort(runs)
    again = order[1:][order[1:] == order[:-1]]
    if not len(again):
        return 0
    at = np.flatnonzero(np.isin(runs, again))
    edge = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + width, -1)
    return int((np.cumsum(edge) > 0).sum())


def _duplicate_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip("\t\x0b\x0c\r ")]
    return len(lines) - len(set(lines))


def text_statistics(text: str | None, hashes: np.ndarray) -> tuple[float, ...]:
    """The counts named in ``COUNTS``, then the values named in ``FEATURES``."""
    text, raw = text or "", encoded(text)
    n = len(hashes)
    chars = len(text) - _among(raw, SPACES)
    symbols, lines, repeated = _among(raw, SYMBOLS), _duplicate_lines(text), _repeated_words(hashes)
    echoes = int((hashes[1:] == hashes[:-1]).sum())
    size, letters = n + PRIOR_WORDS, chars + 5 * PRIOR_WORDS
    return (
        n, chars, symbols, lines, repeated,
        np.sqrt(symbols / size), np.sqrt(_among(raw, UPPER) / letters), np.sqrt(_among(raw, MARKS) / size), np.sqrt(echoes / size),
        np.sqrt(repeated / size), np.sqrt(lines / (text.count("\n") + 5)), np.log((chars + 5 * PRIOR_WORDS) / size),
    )


def _statistics(slices: Iterator[pa.StructArray]) -> Iterator[dict]:
    for rows in slices:
        texts = rows.field("text").to_pylist()
        hashes = word_hashes([encoded(t) for t in texts], fold_case=False)
        table = np.array([text_statistics(t, h) for t, h in zip(texts, hashes, strict=True)], float).reshape(len(texts), -1)
        yield {n: table[:, i].astype(np.int64) if n in COUNTS else table[:, i] for i, n in enumerate((*COUNTS, *FEATURES))}


_STATISTICS = ", ".join([*(f"{c} long" for c in COUNTS), *(f"{f} double" for f in FEATURES)])


def _estimates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre, whitening matrix and log determinant from each group's moments."""
    names = list(FEATURES)
    floor = np.diag(np.square(list(FEATURES.values())))
    for frame in batches:
        rows = []
        for r in frame.to_dict("records"):
            mean = np.array([r[f"m_{a}"] for a in names])
            cov = np.array([[r[f"c_{min(a, b)}_{max(a, b)}"] for b in range(len(names))] for a in range(len(names))]) - np.outer(mean, mean)
            values, vectors = np.linalg.eigh((cov + cov.T) / 2)
            cov = vectors @ np.diag(np.maximum(values, 0)) @ vectors.T + floor
            whiten = np.linalg.inv(np.linalg.cholesky(cov))
            rows.append((r["_group"], r["_start"], mean.tolist(), whiten.ravel().tolist(), float(np.linalg.slogdet(cov)[1])))
        yield pd.DataFrame(rows, columns=["_group", "_start", "centre", "whiten", "log_det"])


_ESTIMATE = "_group string, _start int, centre array<double>, whiten array<double>, log_det double"


def _moments(rows: DataFrame) -> DataFrame:
    names = list(FEATURES)
    means = [F.expr(f"avg({a}) AS m_{a}") for a in names]
    products = [F.expr(f"avg({a} * {b}) AS c_{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names) if i <= j]
    return rows.groupBy("_group", "_start").agg(*means, *products).mapInPandas(_estimates, _ESTIMATE)


def _distance_sql() -> str:
    """Squared Mahalanobis distance of a row from its group's centre."""
    names = list(FEATURES)
    rows = (" + ".join(f"({a} - centre[{j}]) * whiten[{i * len(names) + j}]" for j, a in enumerate(names[: i + 1])) for i in range(len(names)))
    return " + ".join(f"power({r}, 2)" for r in rows)


def _chi_square(d: int, z: float) -> float:
    """Quantile of chi-square with ``d`` degrees at the normal quantile ``z`` (Wilson-Hilferty)."""
    return d * (1 - 2 / (9 * d) + z * (2 / (9 * d)) ** 0.5) ** 3


def _sent(groups: DataFrame, n: int) -> DataFrame:
    """A table of ``n`` groups, sent to all tasks if it is small, so that the rows joined with it stay spread out."""
    return F.broadcast(groups) if n <= BROADCAST_GROUPS else groups


def _nearest(rows: DataFrame, distance: str, share: float, n: int) -> DataFrame:
    cuts = rows.groupBy("_group", "_start").agg(F.percentile_approx(distance, share, 1000).alias("_cut"))
    return rows.join(_sent(cuts, n), ["_group", "_start"]).where(F.col(distance) <= F.col("_cut"))


def robust_estimates(stats: DataFrame, n: int) -> DataFrame:
    """The MCD estimate of each of about ``n`` groups: its centre, whitening matrix and scale.

    Concentration starts from the rows nearest the medians, once by Euclidean
    distance and once by greatest deviation; the smaller determinant wins.
    """
    medians = stats.groupBy("_group").agg(*[F.expr(f"percentile_approx({a}, 0.5, 1000) AS med_{a}") for a in FEATURES])
    off = [f"abs({a} - med_{a}) / {floor}" for a, floor in FEATURES.items()]
    euclidean, greatest = " + ".join(f"power({x}, 2)" for x in off), f"greatest({', '.join(off)})"
    started = stats.join(_sent(medians, n), "_group").select("_group", *FEATURES, F.expr(f"posexplode(array({euclidean}, {greatest})) AS (_start, _d)"))
    found = saved(_moments(_nearest(started, "_d", 0.5, n)), n)
    distance = F.expr(_distance_sql())
    for _ in range(STEPS):
        found = saved(_moments(_nearest(stats.join(_sent(found, n), "_group").withColumn("_d", distance), "_d", SUBSET, n)), n)
    best = found.groupBy("_group").agg(F.expr("min_by(struct(centre, whiten), struct(log_det, _start)) AS _e")).select("_group", "_e.*")
    scale = stats.join(_sent(best, n), "_group").withColumn("_d", distance).groupBy("_group").agg(F.percentile_approx("_d", 0.5, 1000).alias("_half"), F.count("*").alias("_n"))
    return saved(best.join(scale, "_group").withColumn("scale", F.greatest(F.col("_half") / _chi_square(len(FEATURES), 0.0), F.lit(1.0))), n)


def _groups(stats: DataFrame, ordinary: Column) -> DataFrame:
    """For each ``_key``, the ``_group`` that judges its rows and the groups whose estimates they serve.

    Only ``ordinary`` rows count. A language is estimated from all its sources,
    and only if one of them needs it; so is the whole table.
    """
    sources = saved(stats.groupBy("_key", "_lang").agg(F.count_if(ordinary).alias("n")), stats.count())
    languages = sources.groupBy("_lang").agg(F.sum("n").alias("n_lang"), F.min("n").alias("least"))
    whole = languages.agg(F.min("n_lang").alias("least_lang"))
    own, language, everything = F.concat(F.lit("source "), "_key"), F.concat(F.lit("language "), "_lang"), F.lit("all")
    large, large_language = F.col("n") >= MIN_GROUP, F.col("n_lang") >= MIN_GROUP
    serves = F.array_compact(F.array(F.when(large, own), F.when(large_language & (F.col("least") < MIN_GROUP), language), F.when(F.col("least_lang") < MIN_GROUP, everything)))
    group = F.when(large, own).when(large_language, language).otherwise(everything)
    return saved(sources.join(languages, "_lang").crossJoin(F.broadcast(whole)).select("_key", group.alias("_group"), serves.alias("_serves")), sources.count())


def judge_quality(docs: DataFrame, cut: float = CUT) -> DataFrame:
    """Add quality statistics and a verdict to every document.

    ``docs`` needs the columns text, lang and source. Returns its rows with a
    struct column ``quality``: the counts of ``COUNTS``, ``base_failed`` (under
    10 words, or over a fifth of the words in repeated runs of five),
    ``distance`` (squared robust distance from the group's centre) and ``kept``.

    A null text counts as empty, a null lang or source as a value of its own.
    A source with under ``MIN_GROUP`` rows within the base rules is judged by its
    language, and a language with so few by the whole table. Only if the whole
    table has so few do the base rules alone apply; the distance is then null.
    Repeated rows all get the same verdict. An empty table gives an empty result.
    """
    measured = add_struct(docs, "quality", _statistics, _STATISTICS)
    group = F.to_json(F.struct(F.col("lang").alias("l"), F.col("source").alias("s")))
    stats = saved(measured.select(group.alias("_key"), F.to_json(F.struct(F.col("lang").alias("l"))).alias("_lang"), "quality.*"))
    ordinary = (F.col("n_words") >= 10) & (F.col("n_repeat_words") * 5 <= F.col("n_words"))
    groups = _groups(stats, ordinary)
    n = groups.count()
    found = robust_estimates(stats.where(ordinary).join(_sent(groups, n), "_key").select(F.explode("_serves").alias("_group"), *FEATURES), n)
    limits = saved(groups.join(found.where(F.col("_n") >= MIN_GROUP), "_group").select("_key", "centre", "whiten", "scale"), n)
    keep = [F.col(f"_d.`{c}`") for c in docs.columns if c.lower() != "quality"]
    row = F.struct(*[F.col(f"`{c}`") for c in measured.columns]).alias("_d")
    judged = measured.select(group.alias("_key"), row, "quality.*").join(_sent(limits, n), "_key", "left")
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    distance = F.expr(_distance_sql()) / F.col("scale")
    kept = ~failed & F.coalesce(distance <= _chi_square(len(FEATURES), cut), F.lit(True))
    return judged.select(*keep, F.struct(*COUNTS, failed.alias("base_failed"), distance.alias("distance"), kept.alias("kept")).alias("quality"))


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = read_documents(spark, location).select("doc_id", "text", "lang", "source")
    return judge_quality(docs).select("doc_id", "quality.*")
