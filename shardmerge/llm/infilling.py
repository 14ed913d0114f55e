"""Fill-in-the-middle texts: a span moves to the end, for a model to learn to fill.

A text is cut into prefix, middle and suffix between units: runs of ASCII
letters, and single other characters. Cuts are found on the UTF-8 bytes. To
state them in code points, an index lists only the characters of several bytes,
with the bytes that they add; a text of ASCII alone has an empty index, and its
byte and code-point positions are the same number.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardmerge.llm.frames import add_struct, read_documents

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN_FROM = 90  # percent of texts that are changed
SUFFIX_FIRST = 20  # percent of the changed texts that begin with the suffix

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


class CodePoints:
    """Converts cuts of a UTF-8 text between bytes and code points."""

    def __init__(self, data: np.ndarray) -> None:
        leads = np.flatnonzero(data >= 0xC0)
        kinds = data[leads]
        extra = np.cumsum(1 + (kinds >= 0xE0).astype(np.int64) + (kinds >= 0xF0))
        self.bytes_at = leads  # where each character of several bytes begins
        self.extra = np.append(0, extra)  # bytes above one a character, before the i-th of them
        self.chars_at = leads - self.extra[:-1]

    def to_chars(self, cut: int) -> int:
        """Code points before byte ``cut``, which must lie between characters."""
        return cut - int(self.extra[np.searchsorted(self.bytes_at, cut)])

    def to_bytes(self, cut: int) -> int:
        """Bytes of the first ``cut`` code points."""
        return cut + int(self.extra[np.searchsorted(self.chars_at, cut)])


def unit_starts(data: np.ndarray) -> np.ndarray:
    """The byte where each unit of a UTF-8 text begins."""
    letter = _LETTER[data]
    begins = ~letter & ((data & 0xC0) != 0x80)
    begins[:1] |= letter[:1]
    begins[1:] |= letter[1:] & ~letter[:-1]
    return np.flatnonzero(begins)


def rearrange(text: bytes, seed: bytes) -> tuple[int, str, int | None, int | None, bytes]:
    """Units, form, code points of prefix and middle, and the new text.

    ``seed`` decides the cuts and the form. Forms: ``psm`` has the prefix first
    and the middle last, ``spm`` the suffix first; ``plain`` is the text as it
    was: for empty texts, texts that hold a marker, and a share of all others.
    """
    digits = sha256(seed).hexdigest()
    h1, h2, h3, h4 = (int(digits[i : i + 8], 16) for i in range(0, 32, 8))
    data = np.frombuffer(text, np.uint8)
    starts = unit_starts(data)
    n = len(starts)
    if not text or h3 % 100 >= PLAIN_FROM or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    a, b = (int(starts[u]) if u < n else len(text) for u in sorted((h1 % (n + 1), h2 % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    index = CodePoints(data)
    counts = index.to_chars(a), index.to_chars(b) - index.to_chars(a)
    if h4 % 100 < SUFFIX_FIRST:
        return n, "spm", *counts, b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", *counts, b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def restore(output: bytes, form: str) -> bytes:
    """The text that :func:`rearrange` was given."""
    if form == "plain":
        return output
    first, middle = output[len(PREFIX) :].split(MIDDLE)
    if form == "spm":
        suffix, prefix = first.split(PREFIX)
    else:
        prefix, suffix = first.split(SUFFIX)
    return prefix + middle + suffix


def fill_in_middle(docs: DataFrame, name: str = "infill", seed: int = 1) -> DataFrame:
    """``docs`` with a struct: n, form, prefix_chars, middle_chars and output.

    ``output`` is the rearranged text. Cuts follow from ``seed`` and doc_id
    alone, so repeated rows get equal results. A null text counts as empty and a
    null doc_id as no digits. Empty texts stay plain with n = 0, texts of any
    length are handled whole, and an empty table stays empty. All columns pass
    through; only one that is already called ``name`` is replaced.
    """

    def run(slices: Iterator[pa.StructArray]) -> Iterator[dict]:
        for rows in slices:
            ids, texts = rows.field("doc_id").to_pylist(), rows.field("text").cast(pa.binary()).to_pylist()
            made = [rearrange(t or b"", f"{seed}:{'' if i is None else i}".encode()) for i, t in zip(ids, texts, strict=True)]
            n, form, prefix, middle, output = zip(*made, strict=True) if made else ([],) * 5
            yield {"n": n, "form": form, "prefix_chars": prefix, "middle_chars": middle, "output": pa.array(output, pa.binary()).cast(pa.string())}

    return add_struct(docs, name, run, "n long, form string, prefix_chars long, middle_chars long, output string")


def restore_texts(docs: DataFrame, name: str = "infill") -> DataFrame:
    """``docs`` with the struct ``restored``, whose ``text`` is rebuilt from output and form alone."""

    def run(slices: Iterator[pa.StructArray]) -> Iterator[dict]:
        for rows in slices:
            made = rows.field(name)
            outputs, forms = made.field("output").cast(pa.binary()).to_pylist(), made.field("form").to_pylist()
            texts = pa.array([restore(o, f) for o, f in zip(outputs, forms, strict=True)], pa.binary())
            yield {"text": texts.cast(pa.string())}

    return add_struct(docs, "restored", run, "text string")


def infilled_documents(spark: SparkSession, location: str) -> DataFrame:
    """Digests of every document's rearranged and restored text."""
    made = restore_texts(fill_in_middle(read_documents(spark, location).select("doc_id", "text")).drop("text"))
    digest = lambda column: F.sha2(F.col(column).cast("binary"), 256)
    return made.select("doc_id", "infill.n", "infill.form", "infill.prefix_chars", "infill.middle_chars", digest("infill.output").alias("output_sha256"), digest("restored.text").alias("restored_sha256"))
