"""Passages of test items in documents, and the search for the documents that fit them best."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tallyhouse.llm import decontaminate, search

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up(rng: random.Random):
    """Documents and test items over few words, so that their passages meet often."""
    def text(n, words=6):
        return "".join(rng.choice(["w", "W", "é", "7"]) + str(rng.randrange(words)) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))

    items = [(i, text(rng.choice([0, 1, 3, 9, 10, 11, 25, 60]), 40 if i % 3 else 6)) for i in range(40)] + [(40, None), (41, "!?"), (42, "W1 x")]
    items += [(50, items[7][1]), (51, items[7][1])]
    docs = []
    for i in range(200):
        parts = [text(rng.randrange(40), 40)]
        for _ in range(rng.randrange(3)):
            cut = (rng.choice(items)[1] or "").split(" ")
            parts += [" ".join(cut[rng.randrange(3):]), text(rng.randrange(5), 40)]
        docs.append((i, " ".join(parts), "x"))
    docs += [(200, None, "x"), (201, "", "x"), (202, " ", "x"), (None, items[9][1], None), (3, docs[3][1], "x")]
    return docs, items


def test_contamination_equals_a_plain_search(spark):
    docs, items = made_up(random.Random(5))
    windows = []
    for item, text in items:
        words = WORDS.findall(lower(text))
        n = min(10, len(words))
        windows += [(str(item), words[i:i + n]) for i in range(len(words) - n + 1) if n]
    expected = []
    for doc, text, _ in docs:
        words = WORDS.findall(lower(text))
        hit, found = set(), set()
        for item, window in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(item)
        expected.append((doc, len(words), len(hit), sorted(found)))
    frame = spark.createDataFrame(docs, "doc_id long, text string, hits string").repartition(3)
    tests = spark.createDataFrame(items, "item_id long, text string")
    assert sum(n > 0 for _, _, n, _ in expected) > 50
    for block_words in (100_000, 300):
        rows = decontaminate.find(frame, tests, block_words=block_words).select("doc.doc_id", "n_words", "n_hit", "item_ids").collect()
        assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    clean = decontaminate.find(frame, tests.limit(0))
    assert clean.count() == len(docs) and clean.where("n_hit > 0 or size(item_ids) > 0").count() == 0
    assert decontaminate.find(frame.limit(0), tests).count() == 0


def test_passages_are_removed(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"Keep this, {item.upper()}! And this as well, with some more words than the passage has."), (2, f"{item} x"), (3, "Left alone."), (4, None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("a b", F.lit(1))
    left = decontaminate.remove(frame, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert left.columns == frame.columns
    assert {r.doc_id: r.text for r in left.collect()} == {
        1: "Keep this, And this as well, with some more words than the passage has.", 3: "Left alone.", 4: None}


def test_ranking_equals_scoring_every_document(spark):
    docs, items = made_up(random.Random(6))
    docs += [(300 + i, docs[i % 7][1], "x") for i in range(60)]
    long = " ".join(f"w{i}" for i in range(150))
    items, docs = items + [(60, long)], docs + [(400, long.upper(), "x"), (401, long[:300], "x")]
    counts = [(i, Counter(WORDS.findall(lower(text)))) for i, text, _ in docs]
    counts = [(i, c) for i, c in counts if c]
    n, words, held = len(counts), sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c)
    expected = []
    for item, text in items:
        found = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(WORDS.findall(lower(text))) if t in c)
            if score:
                found.append((-score, doc is not None, doc))
        expected += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(found)[:10], 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, terms string").repartition(3)
    tests = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (100_000, 200):
        assert sorted(map(tuple, search.search(frame, tests, block_words=block_words).collect()), key=str) == sorted(expected, key=str)
    assert search.search(frame.limit(0), tests).count() == search.search(frame, tests.limit(0)).count() == 0
