"""Find and remove passages of test items in training texts.

The test items form a generalised suffix automaton over words. A text is streamed through it, and the automaton tracks how many of
the last words occur together in some item. Where they reach ``window`` words, all of them are hit. An item with fewer words
counts where it occurs as a whole.

Most words of a text never follow each other in an item. A table of hashed word pairs finds the stretches that could match,
and only these go through the automaton.

Null texts have no words. Repeated rows are treated alike. Null item ids count as an empty id. An empty table of
items leaves every text clean.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from tallyhouse.llm import items as test_items
from tallyhouse.llm.files import work_folder

PIECE = 5000  # words of an item that go into one block together
PAIR_BITS = 22
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


class SuffixAutomaton:
    """All word sequences that occur in some item, with the items of each window."""

    def __init__(self, items: Sequence[tuple[str, Sequence[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extended(last, word)
        self.size = [0] * len(self.next)  # length of the window that ends in this state, if any
        self.items: dict[int, set[str]] = {}
        for name, words in items:
            self._mark(name, words)
        self.shorter = [0] * len(self.next)  # the next state on the way to the root that ends a window
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            up = self.link[state]
            self.shorter[state] = up if self.size[up] else self.shorter[up]
        self.least = min((n for n in self.size if n), default=window)

    def _state(self, length: int, link: int, after: dict[int, int]) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: int) -> int:
        """The state of ``word`` after ``at``, on its own if longer sequences share it."""
        to = self.next[at][word]
        if self.length[to] == self.length[at] + 1:
            return to
        own = self._state(self.length[at] + 1, self.link[to], dict(self.next[to]))
        self.link[to] = own
        while at >= 0 and self.next[at].get(word) == to:
            self.next[at][word] = own
            at = self.link[at]
        return own

    def _extended(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, at = self._state(self.length[last] + 1, 0, {}), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        self.link[new] = self._split(at, word) if at >= 0 else 0
        return new

    def _mark(self, name: str, words: Sequence[int]) -> None:
        size, state = min(self.window, len(words)), 0
        for n, word in enumerate(words, 1):
            state = self.next[state][word]
            if n > size and self.length[self.link[state]] >= size:
                state = self.link[state]
            if n >= size:
                self.size[state] = size
                self.items.setdefault(state, set()).add(name)

    def search(self, words: Sequence[int]) -> Iterator[tuple[int, int, set[str]]]:
        """``start``, ``end`` and items of each window that occurs in ``words``."""
        state = matched = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            at = state
            while at:
                if 0 < (size := self.size[at]) <= matched:
                    yield end - size, end, self.items[at]
                at = self.shorter[at]


class Searcher:
    """Finds the windows of a block of items in batches of texts."""

    def __init__(self, items: Sequence[tuple[str, Sequence[str]]], window: int):
        self.numbers: dict[bytes, int] = {}
        rows = [(name or "", [self.numbers.setdefault(w.encode(), len(self.numbers)) for w in words]) for name, words in items]
        self.automaton = SuffixAutomaton(rows, window)
        self.pairs = np.zeros(1 << PAIR_BITS, bool)
        for _, words in rows:
            ids = np.array(words, np.int64)
            self.pairs[self._pair(ids[:-1], ids[1:])] = True

    @staticmethod
    def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return ((first * 0x9E3779B1 + second) * 0x85EBCA6B >> 7) & ((1 << PAIR_BITS) - 1)

    def find(self, texts: pa.Array) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, set[str]]]]:
        """Words in each text, and for each text with a window its hit words and the items."""
        ids, sizes = test_items.numbered(texts, self.numbers)
        ends = np.cumsum(sizes)
        known = ids >= 0
        joined = np.zeros(len(ids), bool)  # the word may follow the one before it in an item
        joined[1:] = known[1:] & known[:-1]
        joined[(ends - sizes)[sizes > 0]] = False
        at = np.flatnonzero(joined)
        joined[at] = self.pairs[self._pair(ids[at - 1].astype(np.int64), ids[at].astype(np.int64))]
        starts = np.flatnonzero(known & ~joined)
        stops = np.flatnonzero(known & ~np.append(joined[1:], False)) + 1
        long = stops - starts >= self.automaton.least
        found: dict[int, tuple[np.ndarray, set[str]]] = {}
        for start, stop in zip(starts[long], stops[long]):
            row = None
            for a, b, names in self.automaton.search(ids[start:stop].tolist()):
                if row is None:
                    row = int(np.searchsorted(ends, start, side="right"))
                    hits, items = found.setdefault(row, (np.zeros(sizes[row], bool), set()))
                    before = ends[row] - sizes[row]
                hits[start - before + a:start - before + b] = True
                items |= names
        return sizes, found


def find(docs: DataFrame, items: DataFrame, window: int = 10, block_words: int = test_items.BLOCK_WORDS) -> DataFrame:
    """``doc`` (the row of ``docs``), ``n_words``, ``n_hit``, ``item_ids`` (sorted as text) and ``hits`` (a bit for each word) of all rows.

    ``items`` has item_id and text. Items beyond one block are searched for in further passes, each over a written table.
    """
    words = test_items.word_array(F.col("text"))
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words")).where(F.size("words") > 0)
    # Pieces of long items overlap, so that every window lies in one of them.
    start = F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)), F.lit(PIECE)))
    pieces = rows.select("item_id", "words", start.alias("at")).select("item_id", F.slice("words", F.col("at") + 1, PIECE + window).alias("words"))
    nothing = F.lit(None)
    out = docs.select(F.struct("*").alias("doc"), nothing.cast("binary").alias("hits"), F.array().cast("array<string>").alias("item_ids"))
    folder, passes = None, 0
    for block in test_items.blocks(pieces, block_words):
        if passes:
            folder = folder or work_folder(docs.sparkSession, "decontamination")
            out = out.drop("n_words", "n_hit")
            out.write.parquet(f"{folder}/pass-{passes}")
            out = docs.sparkSession.read.schema(out.schema).parquet(f"{folder}/pass-{passes}")
        out, passes = _searched(out, [(r.item_id, r.words) for r in block], window), passes + 1
    return out if passes else _searched(out, [], window)


def _searched(rows: DataFrame, block: list, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(block, window)
        for batch in batches:
            text = batch.column("doc").field("text")
            sizes, found = searcher.find(text.fill_null(""))
            hits, names = batch.column("hits").to_pylist(), batch.column("item_ids").to_pylist()
            n_hit = np.zeros(len(sizes), np.int64)
            for row in {*found, *(i for i, h in enumerate(hits) if h)}:
                new, items = found.get(row, (np.zeros(sizes[row], bool), set()))
                if hits[row]:
                    new = new | np.unpackbits(np.frombuffer(hits[row], np.uint8), count=sizes[row]).astype(bool)
                hits[row], names[row], n_hit[row] = np.packbits(new).tobytes(), sorted({*names[row], *items}), new.sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(hits, pa.binary()), pa.array(names, pa.list_(pa.string())), pa.array(sizes), pa.array(n_hit)],
                ["doc", "hits", "item_ids", "n_words", "n_hit"])

    schema = T.StructType([*rows.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType())])
    return rows.mapInArrow(run, schema)


def without(text: str, hit: np.ndarray) -> str:
    """``text`` without its hit words and what follows them up to the next word."""
    kept, at, cut = [], 0, False
    for word, bad in zip(WORD.finditer(text), hit):
        if bad and not cut:
            kept.append(text[at:word.start()])
        elif cut and not bad:
            at = word.start()
        cut = bad
    return "".join(kept) + ("" if cut else text[at:])


def remove(docs: DataFrame, items: DataFrame, window: int = 10, most: float = 0.5) -> DataFrame:
    """``docs`` without passages of test items; rows with more than the share ``most`` of their words in such passages go."""
    found = find(docs, items, window).where(~(F.col("n_hit") > most * F.col("n_words")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, hits = batch.column("doc"), batch.column("hits")
            texts = doc.field("text").to_pylist()
            for i in np.flatnonzero(hits.is_valid().to_numpy(zero_copy_only=False)):
                texts[i] = without(texts[i], np.unpackbits(np.frombuffer(hits[i].as_py(), np.uint8)))
            names = [f.name for f in doc.type]
            yield pa.RecordBatch.from_arrays([pa.array(texts, doc.field("text").type) if n == "text" else doc.field(i) for i, n in enumerate(names)], names)

    return found.select("doc", "hits").mapInArrow(run, docs.schema)
