"""Words, word hashes and shingles of whole texts, vectorised with numpy.

A word is a run of bytes without ASCII white space, with A-Z lower-cased. All
hashes are functions of the bytes alone, so every task, worker and run agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE_BYTES = 1 << 21  # texts are hashed in groups of about this size, to stay in cache

_EXACT = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER = _EXACT.copy()
_LOWER[65:91] += np.uint64(32)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def encoded(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null is the empty text."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words of a text."""
    return encoded(text).lower().split()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Factors:
    """One odd pseudo-random multiplier per byte position in a word."""

    def __init__(self) -> None:
        self.table = np.empty(0, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.table) < n:
            size = max(64, 2 * n)
            self.table = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        return self.table


_FACTORS = _Factors()


def _hash_piece(texts: list[bytes], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    blob = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = _SPACE[blob]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    text_ends = np.cumsum(lengths + 1)
    counts = np.diff(np.searchsorted(starts, text_ends, "right"), prepend=0)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    inside = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    values = codes[blob[~space]] * _FACTORS.upto(int(sizes.max()))[inside]
    return mix(np.add.reduceat(values, first) + sizes.astype(np.uint64)), counts


def word_hashes(texts: list[bytes], fold_case: bool = True) -> Iterator[np.ndarray]:
    """The 64-bit hashes of each text's words, in order, text by text."""
    codes = _LOWER if fold_case else _EXACT
    i = 0
    while i < len(texts):
        j, size = i, 0
        while j < len(texts) and (j == i or size + len(texts[j]) <= PIECE_BYTES):
            size += len(texts[j])
            j += 1
        hashes, counts = _hash_piece(texts[i:j], codes)
        at = 0
        for n in counts.tolist():
            yield hashes[at : at + n]
            at += n
        i = j


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for every run of ``width`` words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(0x100000001B3) + hashes[k : k + n]
    return mix(total)


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text.

    A text of fewer than ``width`` words is one shingle, its whole word
    sequence; a text without words has none.
    """
    if 0 < len(hashes) < width:
        return windows(hashes, len(hashes)) ^ np.uint64(len(hashes))
    return np.unique(windows(hashes, width))
