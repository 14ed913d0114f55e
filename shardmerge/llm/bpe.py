"""Byte-pair merges for many words at once.

The tokenizer file describes a BPE with word ends: text is lower-cased, white
space is dropped, and the rest is cut into runs of letters, single digits and
runs of other characters. Plain Latin words are cut and merged here, all words
of a batch in step with numpy. Any other word goes to the tokenizers library,
so the ids are always the library's own.
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NO_RANK = np.int32(2**31 - 1)
LONGEST = 64  # bytes of a word merged here
MERGED_ROWS = 4096  # words merged in step, few enough to stay in the processor's cache

#: Kinds of lower-cased bytes. Letters are a-z and those of Latin-1, which UTF-8 writes as LATIN and one more byte;
#: their lower case and normal form are single characters.
SPACE, LETTER, DIGIT, SIGN, STRANGE = range(5)
LATIN = 0xC3
_KINDS = np.full(256, STRANGE, np.uint8)
_KINDS[33:127] = SIGN
_KINDS[48:58] = DIGIT
_KINDS[[LATIN, *range(97, 123), *range(0x80, 0xC0)]] = LETTER
_KINDS[32] = SPACE


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class _Ranks:
    """Rank and result of each mergeable pair, in two hash tables."""

    BITS = 18
    FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))

    def __init__(self, pairs: np.ndarray, merged: np.ndarray) -> None:
        self.keys = np.full((2, 1 << self.BITS), -1, np.int64)
        self.ranks = np.full((2, 1 << self.BITS), NO_RANK, np.int32)
        self.merged = np.append(merged, 0).astype(np.int32)
        slots = np.stack([self._slot(pairs, t) for t in (0, 1)], 1).tolist()
        keys = pairs.tolist()
        for first in range(len(pairs)):  # each pair moves to its other slot when a later one takes its place
            item, table = first, 0
            for _ in range(500):
                slot = slots[item][table]
                out = int(self.ranks[table, slot])
                self.keys[table, slot], self.ranks[table, slot] = keys[item], item
                if out == NO_RANK:
                    break
                item = out
                table = 1 - table if slots[out][table] == slot else table
            else:
                raise ValueError("the merge table does not fit")

    def _slot(self, pairs: np.ndarray, table: int) -> np.ndarray:
        return ((pairs.astype(np.uint64) * self.FACTORS[table]) >> np.uint64(64 - self.BITS)).astype(np.int64)

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pairs = (a.astype(np.int64) << 20) | b
        pairs[(a < 0) | (b < 0)] = -2
        one, two = self._slot(pairs, 0), self._slot(pairs, 1)
        found = np.where(self.keys[0][one] == pairs, self.ranks[0][one], NO_RANK)
        return np.where(self.keys[1][two] == pairs, self.ranks[1][two], found)


def cut_words(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case ``words`` and cut them into pieces, which are merged one by one.

    Returns the bytes of all words with a space before each and three at the
    end, whether a piece ends at each byte, and the places of bytes that only
    the library can judge.
    """
    text = np.frombuffer(bytearray(b" " + b" ".join(words) + b"   ").lower(), np.uint8)
    strange = [np.flatnonzero((text[:-1] == ord("<")) & (text[1:] == ord("|")))]  # a special token may begin here
    high = np.flatnonzero(text > 127)
    first, byte = text[high - 1] == LATIN, text[high]
    second = first & (byte < 0xC0) & (byte != 0x97) & (byte != 0xB7)  # without the signs for times and divided by
    leads = np.zeros(len(high), bool)
    leads[:-1] = (byte[:-1] == LATIN) & second[1:] & (high[1:] == high[:-1] + 1)
    strange.append(high[~(second | leads)])
    text[high[second & (byte < 0x9F)]] += 32
    kinds = _KINDS[text]
    strange.append(np.flatnonzero(kinds == STRANGE))
    ends = np.ones(len(text), bool)
    ends[:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == DIGIT)
    at = np.flatnonzero(text == ord("'"))
    at = at[ends[at - 1]]
    one, two = text[at + 1], text[at + 2]
    short = np.isin(one, list(b"stmd"))
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    ends[at[short | long]] = False  # 's, 't, 'm, 'd, 're, 've and 'll are pieces
    ends[at[short] + 1] = True
    ends[at[long] + 2] = True
    return text, ends, np.concatenate(strange)


class WordEncoder:
    """Token ids of white-space separated words."""

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        with open(tokenizer_file, encoding="utf-8") as f:
            text = f.read()
        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        model = json.loads(text)["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        shown = byte_characters()
        #: The symbol of each byte inside a piece, then of each byte that ends one.
        self.symbols = np.array([vocab[c + end] for end in ("", suffix) for c in shown], np.int32)
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        merges = [(a, b) for a, b in merges if not a.endswith(suffix)]  # nothing follows the end of a piece
        pairs = np.array([(vocab[a] << 20) | vocab[b] for a, b in merges], np.int64)
        self.ranks = _Ranks(pairs, np.array([vocab[a + b] for a, b in merges]))
        self.first_ranks = self.ranks.of(np.repeat(self.symbols, 512), np.tile(self.symbols, 512))

    def _merge(self, codes: np.ndarray) -> np.ndarray:
        """Merge rows of places in ``symbols`` until no pair is left; ids, with -1 after each row's end."""
        own = self.symbols[codes]
        done = np.full_like(own, -1)
        rows = np.arange(len(own))
        ranks = self.first_ranks[codes[:, :-1] << 9 | codes[:, 1:]] if own.shape[1] > 1 else np.full((len(own), 1), NO_RANK)
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(own)), at]
            more = best != NO_RANK
            done[rows[~more], : own.shape[1]] = own[~more]
            rows, own, ranks, at, best = rows[more], own[more], ranks[more], at[more], best[more]
            if not len(rows):
                break
            n, width = np.arange(len(rows)), own.shape[1]
            column = np.arange(width - 1)
            after = own[:, 1:].copy()  # each row without the second symbol of its merged pair
            np.copyto(after, own[:, :-1], where=column <= at[:, None])
            after[n, at] = self.ranks.merged[best]
            own = after
            if width == 2:
                ranks = np.full((len(own), 1), NO_RANK)
                continue
            kept = ranks[:, 1:].copy()
            np.copyto(kept, ranks[:, :-1], where=column[:-1] < at[:, None])
            last = width - 2
            right = np.minimum(at, last - 1)
            kept[n, right] = self.ranks.of(own[n, right], own[n, right + 1])
            left = np.maximum(at - 1, 0)
            kept[n, left] = self.ranks.of(own[n, left], own[n, left + 1])
            ranks = kept
        return done

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers.

        A word's pieces are merged in one row, as no merge reaches over the end of a piece.
        """
        out = [b""] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(sizes + 1) - sizes
        text, ends, strange = cut_words(words)
        codes = text.astype(np.int32) + 256 * ends
        by_library = sizes > LONGEST
        by_library[np.searchsorted(starts, strange, "right") - 1] = True
        for size in np.unique(sizes[~by_library & (sizes > 0)]).tolist():
            alike = np.flatnonzero((sizes == size) & ~by_library)
            for rows in np.split(alike, range(MERGED_ROWS, len(alike), MERGED_ROWS)):
                merged = self._merge(codes[starts[rows][:, None] + np.arange(size)])
                real = merged >= 0
                flat, to = merged[real].astype("<u4").tobytes(), np.cumsum(real.sum(1) * 4).tolist()
                for i, a, b in zip(rows.tolist(), [0, *to], to, strict=False):
                    out[i] = flat[a:b]
        whole = np.flatnonzero(by_library).tolist()
        coded = self.tokenizer.encode_batch_fast([words[i].decode("utf-8", "replace") for i in whole], add_special_tokens=False)
        for i, e in zip(whole, coded, strict=True):
            out[i] = np.array(e.ids, "<u4").tobytes()
        return out


class KnownWords(dict):
    """The packed ids of words met before, with a bound on their number."""

    LIMIT = 600_000

    def __init__(self, encode, limit: int = LIMIT) -> None:
        super().__init__()
        self.encode, self.limit = encode, limit

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after another, and the places between texts.

        Text i has the ids from place i to place i + 1; a null text has none.
        Each distinct word is looked up once.
        """
        if len(self) > self.limit:
            self.clear()
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self.get, distinct))
        unmet = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(unmet, self.encode([distinct[i] for i in unmet]), strict=True):
            self[distinct[i]] = packed[i] = ids
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        order = words.indices.to_numpy()
        counts = sizes[order]
        ends = np.cumsum(counts)
        shift = (np.cumsum(sizes) - sizes)[order] - (ends - counts)  # from a word's place in the texts to that among the distinct words
        ids = np.frombuffer(b"".join(packed), "<u4")[np.repeat(shift, counts) + np.arange(counts.sum())]
        return ids, np.append(0, ends)[np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()])]


@cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept by a worker for its next tasks."""
    return WordEncoder(tokenizer_file)


@cache
def known_words(tokenizer_file: str) -> KnownWords:
    return KnownWords(word_encoder(tokenizer_file).encode)
