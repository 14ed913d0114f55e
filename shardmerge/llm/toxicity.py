"""Toxicity scores from boosted trees over dense text features.

A lexicon is learnt first: words and word stems that mark toxic documents in a
labelled sample, beside a few seed words. Each text is then described by how
densely lexicon words occur, how near they stand to a second person, how many
are disguised, and by capitals and punctuation. Gradient-boosted trees turn
these features into a margin, and isotonic regression on rows that the trees
have not seen turns the margin into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shardmerge.llm.boosting import Isotonic, Trees, fit_isotonic, fit_trees
from shardmerge.llm.frames import add_struct, map_rows, read_documents, saved, text_hash_mod
from shardmerge.llm.words import encoded, words

MAX_LABELLED = 20_000  # labelled rows used to fit the model
THRESHOLD = 0.3
STEM_LETTERS = (4, 5, 6)
MIN_EVIDENCE = 16.0  # least log-likelihood ratio of a lexicon entry, however few words are tested
MAX_LEXICON = 5_000

#: Insults that count as toxic before any label is seen.
SEED_WORDS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
#: Words that address somebody, in the languages of the corpus.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted ustedes vosotros".split())
#: Characters that stand for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "l"})
PUNCTUATION = ".,;:!?\"'()[]{}«»„“”‘’…-–—"
UPPER = bytes(range(65, 91))

CACHED_WORDS = 500_000
PLAIN, HIT, DISGUISED, ADDRESS, LETTER = 0, 1, 2, 3, 4


def _core(word: bytes) -> str:
    return word.decode("utf-8", "replace").lower().strip(PUNCTUATION)


def _units(core: str) -> list[str]:
    """What a word can match in the lexicon: itself, or a stem written ``stem*``."""
    return [core, *(f"{core[:k]}*" for k in STEM_LETTERS if len(core) > k)]


class WordKinds(dict):
    """Kind of each word, worked out at its first use."""

    def __init__(self, lexicon: frozenset[str]) -> None:
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: bytes) -> int:
        core = _core(word)
        if not self.lexicon.isdisjoint(_units(core)):
            kind = HIT
        elif core in SECOND_PERSON:
            kind = ADDRESS
        elif len(core) == 1 and core.isalpha():
            kind = LETTER
        elif not core.isalpha() and any(c.isalpha() for c in core) and self._disguised(word):
            kind = DISGUISED
        else:
            kind = PLAIN
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = kind
        return kind

    def _disguised(self, word: bytes) -> bool:
        raw = word.decode("utf-8", "replace").lower()
        opened = "".join(c for c in raw.translate(DISGUISES) if c.isalpha())
        return opened in self.lexicon or "".join(c for c in raw if c.isalpha()) in self.lexicon


FEATURES = ("hit_rate", "hits", "distinct_hits", "disguised", "addressed", "capitals", "exclamations", "symbols")


def text_features(text: str | None, kinds: WordKinds) -> tuple[float, ...]:
    raw, tokens = encoded(text), words(text)
    n = len(tokens)
    kind = np.fromiter(map(kinds.__getitem__, tokens), np.int8, n)
    hit = np.flatnonzero((kind == HIT) | (kind == DISGUISED))
    disguised = int((kind == DISGUISED).sum())
    letters = np.flatnonzero(kind == LETTER)
    if len(letters) >= 4:  # words written letter by letter
        for run in np.split(letters, np.flatnonzero(np.diff(letters) > 1) + 1):
            disguised += len(run) >= 4 and "".join(_core(tokens[i]) for i in run) in kinds.lexicon
    near = 0
    if len(hit):
        address = np.flatnonzero(kind == ADDRESS)
        if len(address):
            after = address[np.minimum(np.searchsorted(address, hit), len(address) - 1)]
            before = address[np.maximum(np.searchsorted(address, hit) - 1, 0)]
            near = int((np.minimum(abs(after - hit), abs(before - hit)) <= 3).sum())
    found = len(hit) + disguised - int((kind == DISGUISED).sum())
    among = lambda chars: len(raw) - len(raw.translate(None, chars))
    size = len(raw) + 50
    return (found / (n + 20), found, len({tokens[i] for i in hit}), disguised, near, among(UPPER) / size, among(b"!") / size, among(b"#*$%&|<>@") / size)


@dataclass
class ToxicityModel:
    lexicon: frozenset[str]
    trees: Trees
    calibration: Isotonic

    def probability(self, features: np.ndarray) -> np.ndarray:
        return np.clip(self.calibration(self.trees.margin(features)), 0.0, 1.0)


def _feature_rows(texts: list, kinds: WordKinds) -> np.ndarray:
    return np.array([text_features(t, kinds) for t in texts], float).reshape(len(texts), len(FEATURES))


def _count_units(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    seen: tuple[Counter, Counter] = (Counter(), Counter())

    def flush() -> dict:
        units = list(seen[0].keys() | seen[1].keys())
        out = {"unit": units, "clean": [seen[0][u] for u in units], "toxic": [seen[1][u] for u in units]}
        seen[0].clear(), seen[1].clear()
        return out

    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            seen[toxic].update({u for w in set(words(text)) for u in _units(_core(w)) if len(u) > 2})
            if len(seen[0]) + len(seen[1]) > 1_000_000:
                yield flush()
    yield flush()


def learn_lexicon(sample: DataFrame) -> frozenset[str]:
    """Words and stems that occur in toxic sample documents far beyond chance.

    The evidence asked for rises with the number of words tested, so that less
    than one of them is expected to get in by chance. How many toxic documents
    have a word does not matter otherwise, so rare insults count too.
    """
    totals = sample.agg(F.count("*").alias("n"), F.sum("toxic").alias("t")).first()
    toxic, clean = float(totals["t"] or 0), float(totals["n"] - (totals["t"] or 0))
    if not toxic or not clean:
        return frozenset(SEED_WORDS)
    counts = map_rows(sample, _count_units, "unit string, clean long, toxic long").groupBy("unit").agg(F.sum("clean").alias("c"), F.sum("toxic").alias("t"))
    both, share = F.col("c") + F.col("t"), toxic / (toxic + clean)
    evidence = 2 * (F.col("t") * F.log(F.col("t") / (both * share)) + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / (both * (1 - share)))).otherwise(0.0))
    tested = saved(counts.where("t >= 3"), totals["n"])  # the ratio says little about fewer
    least = max(MIN_EVIDENCE, 2 * math.log(max(tested.count(), 1)))  # chance exceeds 2 ln n in less than one of n tests
    marked = tested.where(F.col("t") * clean > 20 * F.col("c") * toxic).where(evidence >= least)
    return frozenset([r["unit"] for r in marked.orderBy(evidence.desc(), "unit").select("unit").limit(MAX_LEXICON).collect()]) | frozenset(SEED_WORDS)


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit the model on at most ``max_labelled`` labelled documents.

    ``usable`` says which labelled ids may be learnt from. The sample is taken
    by a hash of the id, so it does not depend on the order of the rows.
    """
    chosen = labels.where(usable & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = saved(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))  # at most max_labelled small rows are broadcast
    lexicon = learn_lexicon(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        kinds = WordKinds(lexicon)
        for batch in batches:
            rows = _feature_rows(batch.column("text").to_pylist(), kinds)
            yield {"doc_id": batch.column("doc_id"), "toxic": batch.column("toxic"), "x": pa.array(rows.tolist(), pa.list_(pa.float64()))}

    table = map_rows(sample, features, "doc_id long, toxic int, x array<double>").toPandas().sort_values("doc_id")
    x = np.array(table["x"].tolist(), float).reshape(len(table), len(FEATURES))
    y = table["toxic"].to_numpy(float)
    apart = np.random.default_rng(0).random(len(y)) < 1 / 3  # held back from the trees, for calibration
    trees = fit_trees(x[~apart], y[~apart])
    return ToxicityModel(lexicon, trees, fit_isotonic(trees.margin(x[apart]), y[apart]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """Add the probability that a document is toxic, as the double column ``name``.

    Only the column text is read; null counts as empty. All other columns pass
    through, and an existing column ``name`` is replaced.
    """

    def scores(slices: Iterator[pa.StructArray]) -> Iterator[dict]:
        kinds = WordKinds(model.lexicon)
        for rows in slices:
            yield {"score": model.probability(_feature_rows(rows.field("text").to_pylist(), kinds))}

    scored = add_struct(docs, name, scores, "score double")
    return scored.withColumn(name, F.col(f"`{name}`.score"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of the ids."""
    docs = read_documents(spark, location).select("doc_id", "text")
    held_out = text_hash_mod("doc_id", 4) == 2
    model = train_toxicity(docs, spark.read.parquet(f"{location}/labels.parquet"), ~held_out)
    scored = score_toxicity(docs, model, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
