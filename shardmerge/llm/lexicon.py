"""BPE encoding through a minimal acyclic transducer of frequent words.

Frequent words are compiled into an automaton that shares prefixes and
suffixes. The numbers on the arcs of a word's path add up to its rank in the
lexicon, which locates its token ids. The automaton is one flat file that tasks
map into memory. Words it lacks are merged exactly, so the ids never depend on
what the lexicon holds.
"""

from __future__ import annotations

import atexit
import os
import tempfile
from collections import Counter
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardmerge.llm.bpe import KnownWords, WordEncoder, word_encoder
from shardmerge.llm.frames import add_struct, map_rows, read_documents
from shardmerge.llm.words import encoded

LEXICON_WORDS = 1 << 16
COUNTED_WORDS = 150_000  # by a task, before it passes the counts on
KEPT_WORDS = 60_000  # by a worker, in memory
MAX_BYTES = 40  # longer words are merged afresh


class _State:
    __slots__ = ("arcs", "final", "number", "size")

    def __init__(self) -> None:
        self.arcs: dict[int, _State] = {}
        self.final, self.number, self.size = False, -1, 0


def minimal_automaton(words: list[bytes]) -> tuple[_State, list[_State]]:
    """The smallest automaton that accepts the sorted distinct ``words``, and its states."""
    start, register, path, before = _State(), {}, [], b""

    def settle(keep: int) -> None:
        """Replace finished states by equal ones that exist already."""
        while len(path) > keep:
            parent, byte, state = path.pop()
            key = (state.final, *((b, s.number) for b, s in state.arcs.items()))
            if key in register:
                parent.arcs[byte] = register[key]
            else:
                state.number = len(register) + 1
                state.size = state.final + sum(s.size for s in state.arcs.values())
                register[key] = state

    for word in words:
        shared = len(os.path.commonprefix([word, before]))
        settle(shared)
        state = path[-1][2] if path else start
        for byte in word[shared:]:
            state.arcs[byte] = new = _State()
            path.append((state, byte, new))
            state = new
        state.final, before = True, word
    settle(0)
    start.number = 0
    return start, [start, *register.values()]


def save_lexicon(path: str, words: list[bytes], ids: list[bytes]) -> None:
    """Write the transducer: sizes, then arcs, final states and token ids, all 64-bit."""
    order = sorted(range(len(words)), key=words.__getitem__)
    _, states = minimal_automaton([words[i] for i in order])
    arcs = []
    for state in states:
        skipped = int(state.final)
        for byte, to in state.arcs.items():
            arcs.append((state.number << 8 | byte, to.number, skipped))
            skipped += to.size
    table = np.array(sorted(arcs), np.int64).reshape(-1, 3)
    final = np.zeros(len(states), np.int64)
    final[[s.number for s in states if s.final]] = 1
    ends = np.cumsum([0, *(len(ids[i]) // 4 for i in order)])
    flat = np.frombuffer(b"".join(ids[i] for i in order), "<u4")
    sections = [*table.T, final, ends, flat]
    np.concatenate([[len(sections)], [len(x) for x in sections], *sections]).astype("<i8").tofile(path)


class Lexicon:
    """Looks words up in a saved transducer, all words of a batch in step."""

    def __init__(self, path: str) -> None:
        data = np.memmap(path, "<i8", "r")
        sizes = data[1 : 1 + int(data[0])].tolist()
        cuts = np.cumsum([1 + len(sizes), *sizes])
        self.keys, self.next, self.output, self.final, self.ends, self.ids = (data[a:b] for a, b in zip(cuts, cuts[1:], strict=False))

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """Each word's rank in the lexicon, or -1."""
        found = np.full(len(words), -1, np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        rows = np.flatnonzero((sizes <= MAX_BYTES) & (sizes > 0))
        if not len(rows) or not len(self.keys):
            return found
        sizes = sizes[rows]
        letters = np.array([words[i] for i in rows], f"S{MAX_BYTES}").view(np.uint8).reshape(-1, MAX_BYTES)
        state, rank = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        live = np.arange(len(rows))
        for at in range(int(sizes.max())):
            key = state[live] << 8 | letters[live, at]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[arc] == key
            live, arc = live[hit], arc[hit]
            state[live], rank[live] = self.next[arc], rank[live] + self.output[arc]
            ended = sizes[live] == at + 1
            own = live[ended & (self.final[state[live]] == 1)]
            found[rows[own]] = rank[own]
            live = live[~ended]
        return found

    def encoder(self, merge: WordEncoder):
        """A function giving the packed ids of words."""
        flat = np.array(self.ids).astype("<u4").tobytes()

        def encode(words: list[bytes]) -> list[bytes]:
            ranks = self.ranks(words)
            unseen = iter(merge.encode([words[i] for i in np.flatnonzero(ranks < 0)]))
            at, to = (self.ends[np.maximum(ranks, 0) + k] * 4 for k in (0, 1))
            return [next(unseen) if r < 0 else flat[a:b] for r, a, b in zip(ranks.tolist(), at.tolist(), to.tolist(), strict=True)]

        return encode


@lru_cache(maxsize=1)
def lexicon_words(lexicon: str, tokenizer_file: str) -> KnownWords:
    """The words of the lexicon in use, kept by a worker for its next tasks.

    Frequent words are quickly found in the lexicon again, so few are kept.
    """
    return KnownWords(Lexicon(SparkFiles.get(lexicon)).encoder(word_encoder(tokenizer_file)), KEPT_WORDS)


@cache
def vocabulary(tokenizer_file: str) -> pa.StringArray:
    """Each id's token; gaps are empty."""
    from tokenizers import Tokenizer

    by_token = Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=True)
    tokens = [""] * (max(by_token.values(), default=-1) + 1)
    for token, i in by_token.items():
        tokens[i] = token
    return pa.array(tokens, pa.string())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Counts of a task's repeated words; one that no task repeats is not frequent."""
    seen: Counter = Counter()

    def flush() -> dict:
        out = {w: n for w, n in seen.items() if n > 2 and len(w) <= MAX_BYTES}
        seen.clear()
        return {"word": list(out), "n": list(out.values())}

    for batch in batches:
        for text in batch.column("text").to_pylist():
            seen.update(encoded(text).split())
        if len(seen) > COUNTED_WORDS:
            yield flush()
    yield flush()


def build_lexicon(docs: DataFrame, tokenizer_file: str, size: int = LEXICON_WORDS) -> str:
    """Compile the ``size`` most frequent words of all documents.

    Returns the name under which Spark has sent the file to the executors.
    """
    counts = map_rows(docs.select("text"), _count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = [bytes(r["word"]) for r in counts.orderBy(F.desc("n"), "word").limit(size).collect()]
    handle, path = tempfile.mkstemp(prefix="lexicon-", suffix=".bin")
    os.close(handle)
    atexit.register(os.unlink, path)  # executors may fetch it as long as the session lives
    save_lexicon(path, words, WordEncoder(tokenizer_file).encode(words))
    docs.sparkSession.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, tokenizer_file: str, lexicon: str, name: str = "ids") -> DataFrame:
    """Add each text's token ids as the column ``name``, an array of integers.

    The ids are those of the tokenizer without special tokens added. A null or
    empty text has an empty array. All columns of ``docs`` pass through; one
    called ``name`` is replaced.
    """

    def encode(slices: Iterator[pa.StructArray]) -> Iterator[dict]:
        words = lexicon_words(lexicon, tokenizer_file)
        for rows in slices:
            ids, ends = words.ids(rows.field("text"))
            yield {"ids": pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(ids.view("<i4")), type=pa.list_(pa.field("element", pa.int32())))}

    return add_struct(docs, name, encode, "ids array<int>").withColumn(name, F.col(f"`{name}`.ids"))


def decode_ids(rows: DataFrame, tokenizer_file: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text that the array column ``ids`` stands for, special tokens included.

    Tokens are joined by spaces, as the tokenizer has no decoder of its own. The
    ids must be of its vocabulary. A null array gives a null text.
    """

    def decode(slices: Iterator[pa.StructArray]) -> Iterator[dict]:
        tokens = vocabulary(tokenizer_file)
        for struct in slices:
            lists = struct.field(ids)
            ends = np.cumsum([0, *lists.value_lengths().fill_null(0).to_pylist()]).astype(np.int32)
            texts = pc.binary_join(pa.ListArray.from_arrays(ends, tokens.take(lists.flatten())), " ")
            yield {"text": pc.if_else(lists.is_null(), None, texts)}

    return add_struct(rows, name, decode, "text string").withColumn(name, F.col(f"`{name}`.text"))


def bpe_round_trip(spark: SparkSession, location: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    file = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    docs = read_documents(spark, location).select("doc_id", "text")
    ids = encode_texts(docs, file, build_lexicon(docs, file)).select("doc_id", "ids")
    return decode_ids(ids, file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
