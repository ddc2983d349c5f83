"""Score texts for toxicity by weak supervision.

Many weak voters look at a text: one for each word stem that is far more common in toxic texts than in others, and a few for
patterns of writing. A generative label model then treats the true label as hidden. It estimates how often each voter
fires on toxic and on other texts, and how far voters repeat each other, by expectation maximisation. A linear
classifier is trained on the posterior labels and scores every text.

Stems are counted over all training rows. The label model and the classifier are fitted on at most ``sample`` training
rows, chosen by hash, whose votes take a few dozen bytes each.

Null and empty texts cast no vote and get the score of a text without evidence. Null labels do not count. Repeated rows are
scored alike, and an empty table gives no scores. Without training labels of both kinds every text scores the share of toxic labels (0 without any).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from tallyhouse.llm.files import work_folder

WORDS = re.compile(r"[^\W\d_]{3,}")
STEM_LENGTHS = (4, 5, 6, 7)
VOTERS, SAMPLE = 512, 40_000
PATTERNS = {
    "shouting": re.compile(r"\b[A-Z]{3,}\b(?:\W+[A-Z]{3,}\b){2}"),
    "exclaiming": re.compile(r"!{2,}"),
    "accusing": re.compile(r"\byou(?:'re| are)\b", re.I),
}


def stems(text: str) -> Counter:
    """How many different words of the text start with each stem; whole short words count as stems."""
    words = set(WORDS.findall(text.lower()))
    return Counter([w[:n] for n in STEM_LENGTHS for w in words if len(w) >= n or n == STEM_LENGTHS[0]])


def stem_counts(rows: DataFrame) -> DataFrame:
    """``stem``, ``twice`` and in how many ``toxic`` and other (``clean``) texts it occurs (twice: in two words)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {(label, twice): Counter() for label in (0, 1) for twice in (False, True)}
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found = stems(text)
                seen[label, False].update(found.keys())
                seen[label, True].update([s for s, n in found.items() if n > 1])
            if sum(map(len, seen.values())) > 400_000:
                yield _counted(seen)
                for c in seen.values():
                    c.clear()
        yield _counted(seen)

    counts = rows.mapInArrow(run, "stem string, twice boolean, toxic long, clean long")
    return counts.groupBy("stem", "twice").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _counted(seen: dict) -> pa.RecordBatch:
    keys = [(s, twice) for twice in (False, True) for s in seen[0, twice].keys() | seen[1, twice].keys()]
    return pa.RecordBatch.from_arrays(
        [pa.array([s for s, _ in keys], pa.string()), pa.array([t for _, t in keys], pa.bool_()),
         pa.array([seen[1, t][s] for s, t in keys], pa.int64()), pa.array([seen[0, t][s] for s, t in keys], pa.int64())],
        ["stem", "twice", "toxic", "clean"])


def choose_voters(counts: DataFrame, toxic: int, clean: int, most: int) -> list[tuple[str, bool]]:
    """The ``most`` stems that tell toxic texts best, by the likelihood ratio of their counts.

    A stem that occurs in about the same toxic texts as a chosen longer or shorter form of it is left out.
    """
    rate = (F.col("toxic") + 0.5) / (toxic + 1)
    other = (F.col("clean") + 0.5) / (clean + 1)
    gain = F.col("toxic") * F.log(rate / other)
    best = counts.where((F.col("toxic") > 1) & (rate > 4 * other)).withColumn("gain", gain)
    chosen: dict[tuple[str, bool], int] = {}
    for r in best.orderBy(F.desc("gain"), F.length("stem"), "stem", "twice").limit(8 * most).collect():
        forms = [(r.stem[:n], r.twice) for n in STEM_LENGTHS if n < len(r.stem)]
        forms += [k for k in chosen if k[1] == r.twice and k[0].startswith(r.stem)]
        if not any(0.9 * n <= r.toxic <= n / 0.9 for f in forms if (n := chosen.get(f))):
            chosen[r.stem, r.twice] = r.toxic
        if len(chosen) == most:
            break
    return list(chosen)


@dataclass
class Voters:
    lexicon: list[tuple[str, bool]]

    def __post_init__(self):
        self.once = {s: i for i, (s, twice) in enumerate(self.lexicon) if not twice}
        self.twice = {s: i for i, (s, twice) in enumerate(self.lexicon) if twice}
        self.wanted = self.once.keys() | self.twice.keys()
        self.size = len(self.lexicon) + len(PATTERNS)

    def vote(self, texts: list[str]) -> np.ndarray:
        votes, wanted = np.zeros((len(texts), self.size), np.uint8), self.wanted
        for row, text in zip(votes, texts):
            words = set(WORDS.findall(text.lower()))
            found = Counter()
            for n in STEM_LENGTHS:
                found.update([s for w in words if (len(w) >= n or n == STEM_LENGTHS[0]) and (s := w[:n]) in wanted])
            for stem, n in found.items():
                if stem in self.once:
                    row[self.once[stem]] = 1
                if n > 1 and stem in self.twice:
                    row[self.twice[stem]] = 1
            for i, pattern in enumerate(PATTERNS.values(), len(self.lexicon)):
                row[i] = pattern.search(text) is not None
        return votes


def label_posterior(votes: np.ndarray, marks: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each row is toxic under a generative model of the voters.

    The people who marked the rows are one more voter, taken to be right more often than not. A voter's evidence
    is divided by how much the other voters repeat it among rows of the same kind, so a word that several overlapping
    stems report does not count several times.
    """
    posterior = np.where(marks == 1, 0.95, 0.02)
    everywhere = votes.sum(axis=0, dtype=np.float64)
    for _ in range(rounds):
        n1, n0 = posterior.sum(), (1 - posterior).sum()
        fired, together = moments(votes, posterior)
        on = (fired + 0.5) / (n1 + 1)
        off = (everywhere - fired + 0.5) / (n0 + 1)
        shared = np.outer(on, fired)
        together += n1 * np.outer(on, on) - shared - shared.T
        spread = np.maximum(np.sqrt(np.maximum(together.diagonal(), 0)), 1e-6)
        correlation = together / np.outer(spread, spread)
        weight = 1 / np.maximum(1, (np.clip(correlation, 0, 1) ** 2).sum(axis=1))
        hit = np.clip((posterior @ marks + 0.5) / (n1 + 1), 0.8, 0.995)
        slip = np.clip(((1 - posterior) @ marks + 0.5) / (n0 + 1), 0.001, 0.05)
        # A silent voter says little: a toxic text uses few of the words that others use.
        log_odds = times(votes, weight * np.log(on / off)) + np.where(marks == 1, np.log(hit / slip), np.log((1 - hit) / (1 - slip)))
        share = np.clip(posterior.mean(), 1e-4, 0.5)
        updated = 1 / (1 + np.exp(-np.clip(log_odds + np.log(share / (1 - share)), -30, 30)))
        if np.abs(updated - posterior).max() < 1e-4:
            break
        posterior = updated
    return posterior


def slices(x: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """The votes as numbers, few rows at a time, since all of them take four times the memory of ``x``."""
    for at in range(0, len(x), 2048):
        part = slice(at, at + 2048)
        yield part, x[part].astype(np.float32)


def moments(x: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted sums of the columns of ``x`` and of their products."""
    sums, products = np.zeros(x.shape[1]), np.zeros((x.shape[1], x.shape[1]))
    for part, rows in slices(x):
        weighted = rows * weight[part, None].astype(np.float32)
        sums += weighted.sum(axis=0)
        products += weighted.T @ rows
    return sums, products


def times(x: np.ndarray, column: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(0), *(rows @ column for _, rows in slices(x))])


def fit_linear(x: np.ndarray, target: np.ndarray, ridge: float = 0.1, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps, with both labels weighing the same in total.

    ``ridge`` keeps rare voters from large weights.
    """
    share = np.clip(target.mean(), 1e-4, 1 - 1e-4)
    balance = target * 0.5 / share + (1 - target) * 0.5 / (1 - share)
    x = np.hstack([x, np.ones((len(x), 1), np.uint8)])
    decay = np.full(x.shape[1], ridge)
    decay[-1] = 1e-6
    weight = np.zeros(x.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(times(x, weight), -30, 30)))
        bend = moments(x, balance * guess * (1 - guess))[1] + np.diag(decay)
        slope = sum(rows.T @ (balance * (target - guess))[part] for part, rows in slices(x))
        step = np.linalg.solve(bend, slope - decay * weight)
        weight = weight + step * min(1, 4 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-3:
            break
    return weight[:-1], float(weight[-1])


@dataclass
class ToxicityModel:
    voters: Voters
    weight: np.ndarray
    bias: float

    def rate(self, texts: list[str | None]) -> np.ndarray:
        """Scores from 0 to 1."""
        logit = self.voters.vote([t or "" for t in texts]) @ self.weight + self.bias
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc`` (the row of ``docs``, without its text) and ``score`` from 0 to 1."""
        model = self

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rated = pa.array(model.rate(batch.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([batch.column("key"), rated], ["key", "score"])

        rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("key"), "text")
        return rows.mapInArrow(run, T.StructType([rows.schema["key"], T.StructField("score", T.DoubleType())]))

    def keep(self, docs: DataFrame, below: float) -> DataFrame:
        """The whole rows of ``docs`` whose score is under ``below``."""
        model = self

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(model.rate(batch.column("text").to_pylist()) < below))

        return docs.mapInArrow(run, docs.schema)


def fit(docs: DataFrame, labels: DataFrame, voters: int = VOTERS, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from the rows of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks."""
    marks = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    labelled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(marks.hint("merge"), "doc_id")
    # Texts meet their labels once, whatever the size; the steps below read the result.
    folder = work_folder(docs.sparkSession, "toxicity")
    labelled.write.option("compression", "zstd").parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(Voters([]), np.zeros(len(PATTERNS)), 30.0 if toxic else -30.0)
    chosen = Voters(choose_voters(stem_counts(rows.select("text", "toxic")), toxic, clean, voters))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = chosen.vote(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in np.packbits(votes, axis=1)], pa.binary()), batch.column("toxic")], ["votes", "toxic"])

    part = min(1.0, sample / (toxic + clean))
    few = rows.where(_share(F.col("doc_id")) < part).select("text", "toxic").mapInArrow(run, "votes binary, toxic int").collect()
    votes = np.unpackbits(np.array([np.frombuffer(r.votes, np.uint8) for r in few]), axis=1)[:, :chosen.size]
    weight, bias = fit_linear(votes, label_posterior(votes, np.array([r.toxic for r in few])))
    return ToxicityModel(chosen, weight, bias)


def _share(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(1_000_003)) / F.lit(1_000_003)
