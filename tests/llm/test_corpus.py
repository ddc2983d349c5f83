import random
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import hmm, mixing, neardup, toxicity, winnowing


def words(rng: random.Random, n: int) -> str:
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


def test_mix_meets_targets_and_limits(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, rng.randrange(1, 60)), ["a", "b", "c", None][i % 10 % 4], 1) for i in range(1200)]
    rows += [(None, None, "b", 1), (5000, "", "empty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mixing.repetitions(docs).select("doc.source", "size", "source_size", "target", "copies").toPandas()
    assert len(found) == len(rows) and found.copies.between(0, 2).all()
    whole = found["size"].sum()
    by = found.assign(taken=found["size"] * found.copies).groupby("source", dropna=False).agg(
        {"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (by["size"] == by.source_size).all() and (by.target <= 2 * by["size"] + 1e-6).all()
    assert by.target.sum() == pytest.approx(1.5 * whole)
    assert (by.taken - by.target).abs().max() <= 0.02 * whole
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == found.copies.sum()
    assert mixing.mix(docs.limit(0)).count() == 0


def edited(rng: random.Random, text: str, edits: int) -> str:
    parts = text.split(" ")
    for _ in range(edits):
        parts[rng.randrange(len(parts))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(parts)


def test_near_copies_match_all_pairs(spark):
    """Chains, exact copies, short texts and a group whose members are close to the limit."""
    rng = random.Random(2)
    texts = [None, "", " \n", "one", "One", "one two", "a b c d e", "a b c d e f"]
    for size, edits, copies in ((12, 0, 4), (60, 1, 8), (200, 4, 40), (200, 7, 60), (900, 20, 6)):
        base = words(rng, size)
        texts += [edited(rng, base, edits) for _ in range(copies)]
        for _ in range(5):
            texts.append(base := edited(rng, base, max(1, size // 50)))
    texts += [words(rng, 50) for _ in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n", F.lit("x"))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in range(len(texts)):
        before = root[:]
        for i, j in combinations(range(len(texts)), 2):
            if root[i] != root[j] and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
        if root == before:
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.group_documents(docs).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_links_join_what_all_pairs_join():
    rng = np.random.default_rng(8)
    for _ in range(50):
        root = rng.integers(0, 12, 30)
        near = rng.random((30, 30)) < 0.02
        near |= near.T

        def joined(pairs):
            label = {r: r for r in root.tolist()}
            for a, b in pairs:
                low, high = sorted((label[a], label[b]))
                label = {r: low if x == high else x for r, x in label.items()}
            return label

        links = list(zip(*(x.tolist() for x in neardup.joining_links(near, root))))
        every = joined((int(root[i]), int(root[j])) for i, j in np.argwhere(near))
        assert joined(links) == every and len(links) == len(every) - len(set(every.values()))


def test_keep_one_row_of_each_group(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "a b c d e f", "y"), (3, "z", "z"), (None, "z", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_id string")
    assert sorted(neardup.keep_one(docs).collect(), key=str) == sorted([rows[0], rows[3], rows[4]], key=str)


def test_likelihood_and_counts_match_enumeration():
    rng, states, symbols = np.random.default_rng(0), 3, 5
    model = hmm.Model(rng.dirichlet(np.ones(states)), rng.dirichlet(np.ones(states), states), rng.dirichlet(np.ones(symbols), states).T)
    texts, expected, likelihood = [[0, 1, 2, 4], [3], [4, 4, 1]], np.zeros((symbols + states + 1, states)), []
    for text in texts:
        paths = {z: model.start[z[0]] * model.emit[text[0], z[0]]
                 * np.prod([model.move[a, b] * model.emit[w, b] for a, b, w in zip(z, z[1:], text[1:])])
                 for z in product(range(states), repeat=len(text))}
        likelihood.append(np.log10(sum(paths.values())))
        for z, p in paths.items():
            p /= sum(paths.values())
            expected[-1, z[0]] += p
            for w, a in zip(text, z):
                expected[w, a] += p
            for a, b in zip(z, z[1:]):
                expected[symbols + a, b] += p
    assert hmm.log_likelihood(model, np.concatenate(texts), np.array([4, 1, 3])) == pytest.approx(likelihood)
    grid = np.array([t + [-1] * (4 - len(t)) for t in texts])
    assert hmm.expected_counts(model, grid, np.ones(3, bool)) == pytest.approx(expected, abs=1e-5)


def test_model_beats_word_counts_on_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{rng.randrange(30)}" for _ in range(40)), i % 5 != 0) for i in range(400)]
    rows += [(None, None, True), (9000, "", False), (9001, "never seen words", None)]
    out = hmm.score(spark.createDataFrame(rows, "doc_id long, text string, train boolean"), states=4).toPandas()
    assert len(out) == len(rows) and np.isfinite(out.score).all()
    held = out[(out.doc_id < 400) & (out.doc_id % 5 == 0)]
    assert held.score.sum() > held.base_score.sum() + 0.2 * held.n_tokens.sum()
    assert out.set_index("doc_id").n_known[9001] == 1


def test_every_round_counts_all_training_words(spark, monkeypatch):
    """Also where equal texts make up a third of the rows."""
    rng, seen, updated = random.Random(6), [], hmm.Model.updated
    monkeypatch.setattr(hmm.Model, "updated", lambda model, counts, weights: seen.append(
        counts[:len(weights)].sum()) or updated(model, counts, weights))
    rows = [(i, "the same text" if i % 3 == 0 else words(rng, 150), i % 5 != 0) for i in range(90)]
    out = hmm.score(spark.createDataFrame(rows, "doc_id long, text string, train boolean"), states=3).toPandas()
    assert len(seen) == 8 and seen == pytest.approx([out.train_tokens[0]] * 8, rel=1e-4)


def test_held_out_rows_do_not_change_other_scores(spark):
    rng = random.Random(7)
    rows = [(i, words(rng, 200), i % 3 != 0) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean").coalesce(1)
    whole, part = ({r.doc_id: r.score for r in hmm.score(d, states=3).collect()} for d in (docs, docs.where("train")))
    assert {i: whole[i] for i in part} == pytest.approx(part, rel=1e-5) and len(part) == 40


def test_held_out_toxic_texts_are_found(spark):
    rng = random.Random(4)
    # "grobble" and "snarf" are made up to stand for insults.
    rows = [(i, words(rng, 30).replace("w", "word") + (" Grobbles, snarfing" if i % 8 == 0 else ""), int(i % 8 == 0)) for i in range(800)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs.where("doc_id % 3 <> 1"), labels)
    out = {r.doc_id: r.score for r in model.score(docs).select("key.doc_id", "score").collect()}
    assert all((out[i] >= 0.7) == bool(y) for i, _, y in rows) and out[None] < 0.5
    assert model.keep(docs, 0.7).count() == 701
    assert toxicity.fit(docs, labels.limit(0)).keep(docs, 0.7).count() == 801


def test_shared_passages_share_fingerprints(spark):
    rng = random.Random(5)
    passage = words(rng, winnowing.GRAM + winnowing.WINDOW - 1)
    rows = [(words(rng, a) + " " + passage + " " + words(rng, b), words(rng, b) + " " + passage) for a, b in ((0, 9), (5, 1), (40, 300))]
    rows += [(None, ""), ("x", "X "), ("a a a a a a a a a a a a", "a a a a a a a a a a a a")]
    near = winnowing.likeness(winnowing.fingerprint(F.col("a")), winnowing.fingerprint(F.col("b")))
    found = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(near).collect()]
    assert all(0 < x < 1 for x in found[:3]) and found[3:] == [1, 1, 1]


def test_fingerprint_keeps_the_rightmost_of_equal_minima(spark):
    prints = winnowing.fingerprint(F.lit("a " * 12), gram=1, window=4)
    assert spark.range(1).select(winnowing.positions(prints)).first()[0] == list(range(3, 12))
