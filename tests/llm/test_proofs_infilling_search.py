"""Merkle proofs, fill-in-the-middle texts and approximate search against brute force."""

from __future__ import annotations

import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from shardmerge.llm import approximate_search
from shardmerge.llm.approximate_search import approximate_top_k, usable_vectors
from shardmerge.llm.infilling import CodePoints, fill_in_middle, restore_texts
from shardmerge.llm.merkle import document_proofs, folded_root, merkle_proofs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, infill string, tree string"
ODD = [None, "", " \n\t", "one", "a<P>b", "x" * 50_000, "é漢字 𝄞don't 😀" * 9, "<|P|>", "Ab 12"]


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: a source of 300 documents, several small ones, nulls, and repeated rows."""
    found = [(i, f"{ODD[i % 9] or ''} Word {i}", "en", "big" if i % 10 < 6 else f"s{i % 7}", i) for i in range(500)]
    found += [(500 + i, t, None, None, None) for i, t in enumerate(ODD)]
    found += [(None, "no id", None, "big", 1), (None, None, None, "big", 1), *found[:4], (900, "alone", "fr", "é", 5)]
    return found


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The columns ``infill`` and ``tree`` clash with names that the operators use."""
    return spark.createDataFrame([(i, t, lang, source, n, "old", "old") for i, t, lang, source, n in rows], SCHEMA)


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    i, text, lang, source, n = row
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)])


def _grow(leaves):
    """The root of a list of digests, and each one's siblings on the way to it."""
    beside, nodes = [[] for _ in leaves], [(d, [i]) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    beside[i].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1 :])))
        nodes = [(_hash(*[d for d, _ in run]), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], beside


def _proofs(rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, s or ""))
    groups = [sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))) for s in sources]
    trees = [_grow([_leaf(r) for r in group]) for group in groups]
    root, above = _grow([subroot for subroot, _ in trees])
    return root, [(r[0], _leaf(r), subroot, b + up) for group, (subroot, beside), up in zip(groups, trees, above, strict=True) for r, b in zip(group, beside, strict=True)]


def test_proofs_equal_those_of_a_plain_tree(docs, rows):
    root, want = _proofs(rows)
    got = merkle_proofs(docs).withColumn("folded", folded_root(F.col("leaf"), F.col("steps"))).collect()
    assert {(r["root"], r["folded"]) for r in got} == {(root, root)}
    plain = [(r["doc_id"], r["leaf"], r["subroot"], [tuple(s) for s in r["steps"]]) for r in got]
    assert sorted(plain, key=str) == sorted(want, key=str)


def test_proofs_of_tiny_tables(docs, rows):
    assert merkle_proofs(docs.limit(0)).count() == 0
    only = merkle_proofs(docs.where("doc_id = 900")).first()
    assert only["root"] == only["subroot"] == only["leaf"] == _leaf(rows[-1]) and only["steps"] == []


def test_changed_documents_fail_their_proof(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for r in document_proofs(spark, str(tmp_path)).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        changed = crc32(str(r["doc_id"]).encode()) % 5 == 0 and re.search("[A-Z]", r["text"] or "")
        assert r["verified"] == (not changed) == (r["folded_root"] == r["root"])


@pytest.mark.parametrize("text", ["", "plain", "é", "a漢b𝄞c", "😀😀x"])
def test_cuts_convert_both_ways(text):
    index = CodePoints(np.frombuffer(text.encode(), np.uint8))
    for cut in range(len(text) + 1):
        at = len(text[:cut].encode())
        assert (index.to_chars(at), index.to_bytes(cut)) == (cut, at)


def _infilled(i, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    h = [int(_hash(f"1:{'' if i is None else i}")[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilled_texts_and_their_restoration(docs, rows):
    made = fill_in_middle(docs)
    assert made.columns == ["doc_id", "text", "lang", "source", "n_chars", "tree", "infill"] and made.limit(0).count() == 0
    got = restore_texts(made).collect()
    assert sorted((r["doc_id"], *r["infill"]) for r in got if r["doc_id"] is not None) == sorted((r[0], *_infilled(*r[:2])) for r in rows if r[0] is not None)
    assert all(r["restored"]["text"] == (r["text"] or "") for r in got) and len(got) == len(rows)
    assert {r["infill"]["form"] for r in got} == {"plain", "psm", "spm"}


def test_search_finds_most_true_neighbours(spark, monkeypatch):
    """Made-up vectors in several cells, a third of them equal, and some that can't be compared."""
    monkeypatch.setattr(approximate_search, "CELL_ROWS", 300)
    rng = np.random.default_rng(2)
    made = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    made[100:600] = made[100]
    rows = [(i, v) for i, v in enumerate(made.tolist())]
    odd = [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] * 24), (None, made[0].tolist()), (2080, []), (20, rows[20][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = approximate_top_k(usable_vectors(table, "vec_id", "embedding"), F.col("id") % 20 == 0, 10).collect()
    scores, hits = made @ made.T, 0
    for q in range(0, 1500, 20):
        found = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        order = sorted((i for i in range(1500) if i != q), key=lambda i: (-round(scores[q, i], 9), i))[:10]
        assert [r for r, _, _ in found] == list(range(1, 11))
        assert [(-round(s, 9), i) for _, i, s in found] == sorted((-round(scores[q, i], 9), i) for _, i, _ in found)
        hits += len({i for _, i, _ in found} & set(order))
    assert hits >= 0.9 * 750 and {r["query_id"] for r in got} == set(range(0, 1500, 20))


def test_search_in_tiny_tables(spark):
    table = spark.createDataFrame([(20, [1.0, 0.0]), (21, [0.0, -1.0]), (40, [1.0])], "vec_id long, embedding array<float>")
    search = lambda rows: [tuple(r) for r in approximate_top_k(usable_vectors(rows, "vec_id", "embedding"), F.col("id") % 20 == 0, 5).collect()]
    assert search(table) == [(20, 1, 21, 0.0)] and search(table.limit(0)) == []
