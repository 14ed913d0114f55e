"""Each operator against a brute-force version, on small made-up tables."""

from __future__ import annotations

import math
import os
import random
from time import process_time
from zlib import crc32

import numpy as np
import pytest
from shardmerge.llm import jaccard_join
from shardmerge.llm.bpe import word_encoder
from shardmerge.llm.conversations import render_conversations
from shardmerge.llm.jaccard_join import Similarity, drop_near_copies, near_copy_classes, routing_keys
from shardmerge.llm.lexicon import build_lexicon, decode_ids, encode_texts
from shardmerge.llm.mixing import mixing_weights, rake
from shardmerge.llm.quality_grades import fit_ordinal, grade_documents, train_grades
from shardmerge.llm.quality_rules import judge_quality
from shardmerge.llm.token_files import read_token_files, write_token_files
from shardmerge.llm.toxicity import learn_lexicon, score_toxicity, train_toxicity
from shardmerge.llm.vector_search import top_k
from shardmerge.llm.words import words
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, quality string"
ODD = [None, "", " \n\t", "one", "a b", "x" * 50_000, "naïve ÉTÉ 漢字 don't", "<|endoftext|> 12"]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, near copies of them, and odd ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(400)]
    found = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 160))) for _ in range(60)]
    for text in found[:25]:
        for _ in range(3):
            copy = text.split()
            copy[rng.randrange(len(copy))] = "changed"
            found.append(" ".join(copy))
    return [*found, *found[:5], *ODD]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The column ``quality`` clashes with the name that the quality rules add."""
    rows = [(i, t, None if i % 11 == 0 else "en", f"s{i % 2}", "old") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/word_bpe_49k.json"


def _library_ids(tokenizer, texts):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(tokenizer).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def _classes_by_all_pairs(texts, like):
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i : i + like.width]) for i in range(max(1, len(w) - like.width + 1))} if w else set())
    least = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= like.percent * len(a | b) and least[i] != least[j]:
                low, high = sorted((least[i], least[j]))
                least = [low if x == high else x for x in least]
    return {i: (len(s), least[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("like", [Similarity(3, 90), Similarity(5, 80)])
def test_near_copies_match_all_pairs(docs, texts, like):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copy_classes(docs, like).collect()}
    assert got == _classes_by_all_pairs(texts, like)


@pytest.mark.parametrize("percent", [50, 80, 90, 97])
def test_sets_that_barely_link_share_a_key(percent):
    """Random sets of 2 to 3,000 shingles, as different as links allow."""
    rng, like = np.random.default_rng(percent), Similarity(5, percent)
    for size in [*range(2, 60), *rng.integers(60, 3000, 150).tolist()]:
        for grown in (False, True):
            union = rng.integers(0, 2**64, size, np.uint64)
            differ = size - -(-percent * size // 100)
            one = np.sort(union[: size - (0 if grown else differ // 2)])
            two = np.sort(union[differ if grown else differ - differ // 2 :])
            assert differ == 0 or np.intersect1d(routing_keys(one, like), routing_keys(two, like)).size


def test_keys_tell_sets_with_a_common_passage_apart():
    rng, like = np.random.default_rng(1), Similarity(5, 80)
    passage = rng.integers(0, 2**64, 60, np.uint64)
    keys = [set(routing_keys(np.sort(np.append(passage, rng.integers(0, 2**64, 500, np.uint64))), like).tolist()) for _ in range(200)]
    assert sum(bool(a & b) for i, a in enumerate(keys) for b in keys[:i]) < 200


def test_large_blocks_are_compared_in_full(spark, monkeypatch):
    """Made-up texts that drift away from one another, in a block of many tiles."""
    monkeypatch.setattr(jaccard_join, "TILE", 8)
    monkeypatch.setattr(jaccard_join, "HUBS", 1)
    rng, text, texts = random.Random(4), [f"w{i}" for i in range(150)], []
    for k in range(90):
        for _ in range(rng.choice([0, 1, 2, 5])):
            text[rng.randrange(len(text))] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(text))
    want = _classes_by_all_pairs(texts, Similarity(5, 80))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copy_classes(docs, Similarity(5, 80)).collect()}
    assert got == want and 1 < len({c for _, c in want.values()}) < 60


def test_one_document_of_each_class_stays(docs, spark):
    kept = drop_near_copies(docs, Similarity(5, 80))
    assert kept.columns == docs.columns
    assert kept.count() < docs.count() and drop_near_copies(docs.limit(0), Similarity()).count() == 0


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 9, (400, 6))
    vectors[50:90] = vectors[50]  # many equal vectors, so scores tie
    base = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "id long, vector array<long>")
    got = sorted(tuple(r) for r in top_k(base, base.where("id % 50 = 0"), 5).collect())
    scores = vectors @ vectors.T
    want = []
    for q in range(0, 400, 50):
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[q, i], i))[:5]
        want += [(q, rank + 1, i, int(scores[q, i])) for rank, i in enumerate(best)]
    assert got == want


def test_ids_and_decoded_text_are_the_librarys(docs, texts, tokenizer):
    from tokenizers import Tokenizer

    rows = decode_ids(encode_texts(docs, tokenizer, build_lexicon(docs, tokenizer, size=50)), tokenizer).collect()
    want, library = _library_ids(tokenizer, texts), Tokenizer.from_file(tokenizer)
    assert {r["doc_id"]: r["ids"] for r in rows} == dict(enumerate(want))
    assert {r["doc_id"]: r["decoded"] for r in rows} == {i: library.decode(ids, skip_special_tokens=False) for i, ids in enumerate(want)}


def test_new_words_have_the_librarys_ids(tokenizer):
    """Made-up words of signs, short forms, accents and other scripts."""
    rng, letters = random.Random(6), "abstmdrevlSTMDREVL'''''.,-<|>019_éÉßÿ×÷Àªµ漢\u0301\u00a0İ\x1c\x7f’🙂٣"
    new = ["".join(rng.choices(letters[: rng.choice([35, 41, 99])], k=rng.choice([1, 2, 4, 9, 30, 64, 65]))) for _ in range(20_000)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in word_encoder(tokenizer).encode([w.encode() for w in new])] == _library_ids(tokenizer, new)


def test_new_words_take_about_half_the_librarys_time_at_most(tokenizer):
    """Made-up words, none of them met before."""
    rng, encoder, shares = random.Random(7), word_encoder(tokenizer), []
    for _ in range(7):
        new = ["".join(rng.choices("etaoinshrdlucmfw", k=rng.randint(4, 14))) for _ in range(20_000)]
        packed, start = [w.encode() for w in new], process_time()
        encoder.encode(packed)
        middle = process_time()
        encoder.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        shares.append((middle - start) / (process_time() - middle))
    assert min(shares) < 0.55


def test_token_files_hold_every_id_in_order(docs, texts, tokenizer, tmp_path):
    shards = write_token_files(docs, str(tmp_path / "tokens"), tokenizer)
    got, start, want = sorted(tuple(r) for r in read_token_files(shards, str(tmp_path / "tokens")).collect()), 0, []
    for i, ids in enumerate(_library_ids(tokenizer, texts)):
        data = np.array([*ids, 1], "<u4")
        want.append((i, start, len(data), crc32(data.tobytes())))
        start += len(data)
    assert got == want


def test_quality_rules(docs, spark):
    judged = judge_quality(docs)
    assert judged.columns == ["doc_id", "text", "lang", "source", "quality"] and judged.count() == docs.count()
    junk = spark.createDataFrame([(1, "a b c d e " * 9, "en", "s", ""), (2, "tick\ntick\n\nno", "en", "s", "")], SCHEMA)
    got = {r["doc_id"]: r["quality"] for r in judge_quality(junk).collect()}
    assert (got[1]["n_repeat_words"], got[1]["kept"]) == (45, False) and got[2]["n_dup_lines"] == 1


def test_every_source_is_checked_for_outliers(spark):
    """Made-up texts: a source of mostly short junk, and a language with few rows, each with one text of symbols."""
    rng = random.Random(5)
    plain = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(80))
    odd = " ".join(f"#${k}%&|" for k in range(80))
    rows = [(plain(), "en", "good") for _ in range(150)] + [(plain(), "en", "junk") for _ in range(60)] + [("too short", "en", "junk")] * 90
    rows += [(plain(), "fr", "few") for _ in range(20)] + [(odd, "en", "junk"), (odd, "fr", "few")]
    judged = judge_quality(spark.createDataFrame([(i, *r, "") for i, r in enumerate(rows)], SCHEMA)).select("text", "quality.*").collect()
    assert all(r["distance"] is not None for r in judged)
    assert [r["kept"] for r in judged if r["text"] == odd] == [False, False]
    assert np.mean([r["kept"] for r in judged if r["text"] not in (odd, "too short")]) > 0.97


def test_conversations_keep_the_longest(spark):
    """Made-up chats: 1 and 2 are snapshots of 3, 4 repeats 3, and 5 stands alone."""
    turns = [("user", "hi"), ("assistant", "hello <|end|>"), ("user", None)]
    rows = [(c, t, *turns[t]) for c, n in ((1, 1), (2, 2), (3, 3), (4, 3)) for t in range(n)] + [(5, 0, None, "alone"), (5, 0, None, "alone"), (None, 0, "user", "lost")]
    got = {r["conv_id"]: r["text"] for r in render_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {3: "<|user|>\nhi<|end|>\n<|assistant|>\nhello < |end|><|end|>\n<|user|>\n<|end|>\n", 5: "<|user|>\nalone<|end|>\n"}


def test_mixing_meets_the_targets(docs):
    tokens = np.array([5.0, 20, 10, 40])
    weights = rake(tokens, [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])], [np.array([0.5, 0.5]), np.array([0.3, 0.7])])
    assert (tokens * weights)[:2].sum() / 75 == pytest.approx(0.5) and (tokens * weights)[::2].sum() / 75 == pytest.approx(0.3)
    mixed = mixing_weights(docs, {"source": F.col("source"), "lang": F.col("lang")}, keep=0.5).select("mix.*").toPandas()
    assert len(mixed) == docs.count() and (mixed["n_tokens"] * mixed["probability"]).sum() == pytest.approx(mixed["n_tokens"].sum() / 2, rel=1e-3)


def test_learnt_scores_on_held_out_rows(spark):
    """Made-up texts: insults mark the toxic ones, and shouting the poor ones."""
    rng = random.Random(1)
    plain = ["river", "stone", "cloud", "green", "walks", "slowly", "under", "the"]
    rows = []
    for i in range(600):
        text = rng.choices(plain, k=30)
        if i % 3 == 0:
            text[7] = "idiot"
        rows.append((i, " ".join(text).upper() + "!!" if i % 5 == 0 else " ".join(text), int(i % 3 == 0), int(i % 5 != 0)))
    table = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, toxic int, grade int")
    model = train_toxicity(table, table, F.col("doc_id") % 2 == 0)
    scored = score_toxicity(table, model).where("doc_id % 2 = 1").collect()
    assert np.mean([(r["toxicity"] >= 0.3) == bool(r["toxic"]) for r in scored]) > 0.97
    grades = grade_documents(table, train_grades(table.where("doc_id % 2 = 0"), table), name="rated").where("doc_id % 2 = 1").collect()
    assert np.mean([r["rated"]["kept"] == bool(r["grade"]) for r in grades]) > 0.97
    assert len(fit_ordinal([], np.empty(0, int), 2).thresholds) == 2


def test_rare_insults_enter_the_lexicon(spark):
    """Made-up texts: 8 of 1,000 toxic ones have a rare insult that no clean one has."""
    rng = random.Random(2)
    plain = ["river", "stone", "cloud", "green", "walks", "slowly", "under", "the"]
    rows = [(" ".join([*rng.choices(plain, k=12), *(["blorf"] if i < 8 else ["idiot"] if i < 1000 else [])]), int(i < 1000)) for i in range(10_000)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert "blorf" in lexicon and lexicon.isdisjoint(plain)
