"""A hidden Markov language model over words, trained and applied across partitions.

Words that make up at least one in ``RARE`` of all training words, so at most ``RARE`` of them, have emission probabilities of
their own. Every other word belongs to one of 256 classes by how it starts: a state emits the class, and the word
follows from the class by its count. Counts of rare words stay in a table that is joined by word, so
nothing that grows with the vocabulary is sent to every task.

Texts are written once as numbers of words, which all later steps read. Every round of Baum-Welch training goes through
all training rows: each task adds up its expected counts, and their sums give the next parameters. Texts are trained on in runs of
``SEGMENT`` words, and each run also sees ``CONTEXT`` words on both sides, so that its states fit what surrounds it. Scoring runs the
scaled forward recursion over each whole text, so the likelihood is exact.

Null and empty texts consist of the end token alone. Repeated rows are scored alike, each on a row of its own. Without
training rows all words are unseen and the score follows from the smoothing. An empty table gives no scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tallyhouse.llm.files import work_folder

RARE, CLASSES, STATES = 1 << 20, 256, 8
END = b""  # no word is empty
SEGMENT, CONTEXT, ROWS, ROUNDS = 128, 16, 2048, 8


def word_key(word: bytes) -> int:
    """A hash whose last byte is the word's class, which depends on its first bytes."""
    return (xxhash.xxh64_intdigest(word) & ~0xFF | xxhash.xxh32_intdigest(word[:3]) & 0xFF) - (1 << 63)


def words(text: str) -> list[bytes]:
    return [*text.encode().lower().split(), END]


def count_words(docs: DataFrame) -> DataFrame:
    """``key`` and ``n`` of each word in the training rows; each task adds up its own words first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def rows() -> pa.RecordBatch:
            out = [pa.array([word_key(w) for w in counts], pa.int64()), pa.array(list(counts.values()), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(out, ["key", "n"])

        for batch in batches:
            for text in batch.column("text"):
                counts.update(words(text.as_py()))
                if len(counts) > 250_000:
                    yield rows()
        yield rows()

    return docs.where("train").select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


class _Symbols(dict):
    """Numbers of words: frequent ones have their own, all others that of their class."""

    def __init__(self, keys: np.ndarray):
        self.frequent = dict(zip(keys.tolist(), range(len(keys))))

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        key = word_key(word)
        self[word] = n = self.frequent.get(key, len(self.frequent) + (key & 0xFF))
        return n


@dataclass
class Vocabulary:
    keys: np.ndarray  # of the frequent words
    counts: np.ndarray  # their training counts
    class_size: np.ndarray  # training tokens of each class of rare words
    class_words: np.ndarray  # distinct ones among them
    tokens: int
    distinct: int

    def weights(self) -> np.ndarray:
        """Smoothed counts of all symbols; a class keeps room for one unseen word."""
        return np.concatenate([self.counts + 0.5, self.class_size + 0.5 * (self.class_words + 1)])

    def symbols(self) -> _Symbols:
        return _Symbols(self.keys)


def vocabulary(counts: DataFrame) -> Vocabulary:
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    frequent = F.col("n") * RARE >= (total["n"] or 0)
    head = counts.where(frequent).select("key", "n").orderBy("key").toPandas()
    rest = counts.where(~frequent).groupBy(F.col("key").bitwiseAND(0xFF).alias("class")).agg(
        F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    size, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in rest:
        size[r["class"]], distinct[r["class"]] = r["n"], r["v"]
    return Vocabulary(head["key"].to_numpy(np.int64), head["n"].to_numpy(np.float64), size, distinct, total["n"] or 0, total["v"])


@dataclass
class Model:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # one row for each symbol

    @cached_property
    def lookup(self) -> np.ndarray:
        """``emit`` with a last row of ones, for places without a word."""
        return np.vstack([self.emit, np.ones(len(self.start))]).astype(np.float32)

    @classmethod
    def initial(cls, weights: np.ndarray, states: int, seed: int = 7) -> Model:
        share = np.random.default_rng(seed).dirichlet(np.ones(states), len(weights))
        return cls(np.full(states, 1 / states), np.full((states, states), 0.2 / states) + 0.8 * np.eye(states), cls.spread(weights, share))

    @staticmethod
    def spread(weights: np.ndarray, share: np.ndarray) -> np.ndarray:
        emit = weights[:, None] * share
        return emit / emit.sum(axis=0)

    def updated(self, counts: np.ndarray, weights: np.ndarray) -> Model:
        """Parameters from expected counts: rows of symbols, then of moves, then the starts."""
        k = len(self.start)
        seen, move, start = counts[:len(weights)], counts[len(weights):-1] + 0.1, counts[-1] + 0.1
        prior = seen.sum(axis=0) / max(seen.sum(), 1e-9) if seen.sum() else np.full(k, 1 / k)
        share = (seen + 0.5 * prior + 1e-6) / (seen.sum(axis=1, keepdims=True) + 0.5 + 1e-6 * k)
        return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), self.spread(weights, share))


def expected_counts(model: Model, ids: np.ndarray, first: np.ndarray, total: np.ndarray | None = None,
                    counted: np.ndarray | None = None) -> np.ndarray:
    """Baum-Welch counts of rows of symbols (-1 fills short rows); ``first`` marks rows that start a text.

    Only places in ``counted`` count, by default all with a symbol. They are added to ``total``, if given. Arrays have a row for each state, so that each step works on long rows.
    """
    k, (rows, length) = len(model.start), ids.shape
    if total is None:
        total = np.zeros((len(model.emit) + k + 1, k), order="F")
    symbols = np.ascontiguousarray(ids.T)
    here = symbols >= 0 if counted is None else np.ascontiguousarray(counted.T)
    emit = np.ascontiguousarray(model.lookup[symbols].transpose(0, 2, 1))
    move = model.move.astype(np.float32)
    settled = np.linalg.matrix_power(model.move, 64)[0]
    ahead = np.empty((length, k, rows), np.float32)
    scale = np.empty((length, rows), np.float32)
    at = np.where(first, model.start[:, None], settled[:, None]).astype(np.float32)
    for t in range(length):
        at = np.multiply(at if t == 0 else move.T @ at, emit[t], out=ahead[t])
        scale[t] = np.maximum(at.sum(axis=0), 1e-30)
        at /= scale[t]
    moves, back = np.zeros((k, k)), np.ones((k, rows), np.float32)
    for t in range(length - 1, -1, -1):
        into = emit[t] * back / scale[t]
        ahead[t] *= back
        ahead[t] *= here[t] / np.maximum(ahead[t].sum(axis=0), 1e-30)
        if t:
            moves += (ahead[t - 1] * here[t]) @ into.T
            back = move @ into
    flat = symbols.reshape(-1)
    for s in range(k):
        np.add.at(total[:, s], flat, ahead[:, s].reshape(-1).astype(np.float64))
    total[len(model.emit):-1] += moves * model.move
    total[-1] += ahead[0][:, first].sum(axis=1)
    return total


def log_likelihood(model: Model, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """log10 probability of each text by the scaled forward recursion; ``ids`` holds the texts one after the other."""
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts, longest = starts[order], lengths[order]
    alive = np.searchsorted(-longest, -np.arange(longest[0] if len(longest) else 0), side="left")
    total = np.zeros(len(lengths))
    at = np.tile(model.start, (len(lengths), 1))
    for t, n in enumerate(alive):
        at = (at[:n] if t == 0 else at[:n] @ model.move) * model.emit[ids[starts[:n] + t]]
        scale = at.sum(axis=1)
        at /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(lengths))
    out[order] = total
    return out


def encoded(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Each text as numbers of symbols, with a number of its own and the hashes of its rare words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, row, head = vocab.symbols(), TaskContext.get().partitionId() << 40, len(vocab.keys)
        # Separate words take many times the memory of their text, so few texts are split at once.
        for batch in (b.slice(at, 512) for b in batches for at in range(0, b.num_rows, 512)):
            texts = [words(t) for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, texts)])
            flat = list(chain.from_iterable(texts))
            ids = np.fromiter(map(symbols.__getitem__, flat), np.int32, len(flat))
            rare = np.flatnonzero(ids >= head)
            keys = pa.array([word_key(flat[i]) for i in rare], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(texts))), batch.column("doc_id"), batch.column("train"),
                 pa.array([ids[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, ends), pa.int32()), keys)], ["row", "doc_id", "train", "ids", "rare"])
            row += len(texts)

    return docs.select("doc_id", "text", "train").mapInArrow(run, "row long, doc_id long, train boolean, ids binary, rare array<long>")


def _decoded(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts, one after the other, and how many each has."""
    texts = batch.column("ids").to_pylist()
    return np.frombuffer(b"".join(texts), np.int32), np.fromiter(map(len, texts), np.int64, len(texts)) // 4


def train(texts: DataFrame, vocab: Vocabulary, states: int) -> Model:
    """Parameters after ``ROUNDS`` rounds, each over all encoded texts with ``train``."""
    weights = vocab.weights()
    model = Model.initial(weights, states)
    rows = texts.where("train").select("ids")
    for _ in range(ROUNDS):
        counts = np.zeros((len(weights) + states + 1, states))
        found = _summed(rows, model).toArrow()
        counts[found.column("row").to_numpy()] = np.stack([c.to_numpy() for c in found.columns[1:]], axis=1)
        model = model.updated(counts, weights)
    return model


def _summed(rows: DataFrame, model: Model) -> DataFrame:
    """Expected counts over all tasks, one row for each symbol or state that occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            ids, lengths = _decoded(batch)
            count = -(-lengths // SEGMENT)
            text = np.repeat(np.arange(len(lengths)), count)
            within = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
            before = np.where(within > 0, CONTEXT, 0)
            start = (np.cumsum(lengths) - lengths)[text] + within * SEGMENT - before
            size = np.minimum(lengths[text] - within * SEGMENT, SEGMENT + CONTEXT) + before
            order = np.argsort(-size, kind="stable")
            for at in range(0, len(order), ROWS):
                some = order[at:at + ROWS]
                place = np.arange(size[some[0]])
                grid = ids[np.minimum(start[some, None] + place, len(ids) - 1)]
                grid[place >= size[some, None]] = -1
                counted = (place >= before[some, None]) & (place < np.minimum(size[some], before[some] + SEGMENT)[:, None])
                total = expected_counts(model, grid, within[some] == 0, total, counted)
        if total is not None:
            there = np.flatnonzero(total.sum(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(there), *(pa.array(c) for c in total[there].T)], names)

    names = ["row", *(f"c{s}" for s in range(len(model.start)))]
    parts = rows.mapInArrow(run, "row long, " + ", ".join(f"{n} double" for n in names[1:]))
    return parts.groupBy("row").agg(*[F.sum(n).alias(n) for n in names[1:]])


def score(docs: DataFrame, states: int = STATES) -> DataFrame:
    """Train on the rows of ``docs`` (doc_id, text, train) with ``train`` and score all rows.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (log10 under smoothed word counts) and score (log10
    under the model), both over all words and the end token.
    """
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "hidden-markov")

    def settled(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("train", F.lit(False)).alias("train"))
    counts = settled(count_words(docs), "counts")
    vocab = vocabulary(counts)
    texts = settled(encoded(docs, vocab), "texts")
    model = train(texts, vocab, states)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, weights, every = len(vocab.keys), vocab.weights(), np.log10(vocab.tokens + 0.5 * (vocab.distinct + 1))
        # A rare word's own term, log10 of its count + 0.5, is added later from the table of counts.
        base = np.where(np.arange(len(weights)) < head, np.log10(weights), 0.0)
        inside = np.where(np.arange(len(weights)) < head, 0.0, np.log10(weights))
        known = np.concatenate([vocab.counts > 0, np.zeros(CLASSES, bool)])
        for batch in batches:
            ids, lengths = _decoded(batch)
            starts = np.cumsum(lengths) - lengths
            total = (lambda x: np.add.reduceat(x[ids], starts)) if len(lengths) else (lambda x: np.zeros(0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(lengths), pa.array(total(known.astype(np.int64))),
                 pa.array(total(base) - lengths * every), pa.array(log_likelihood(model, ids, lengths) - total(inside))],
                ["row", "doc_id", "n_tokens", "known", "base", "score"])

    scored = texts.select("row", "doc_id", "ids").mapInArrow(
        run, "row long, doc_id long, n_tokens long, known long, base double, score double")
    looked_up = texts.select("row", F.explode("rare").alias("key")).join(counts, "key", "left")
    rest = looked_up.groupBy("row").agg(F.count("n").alias("found"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("terms"))
    terms = F.coalesce("terms", F.lit(0.0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(vocab.tokens).cast("long").alias("train_tokens"), (F.col("base") + terms).alias("base_score"), (F.col("score") + terms).alias("score"))
