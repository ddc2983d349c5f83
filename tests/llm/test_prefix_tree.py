import hashlib
import random
from collections import defaultdict

import pytest

from tallyhouse.llm import prefix_tree


def plain(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node by trying all prefixes of all conversations."""
    members = defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    inner = defaultdict(set)
    for node in members:
        if node:
            inner[node[:-1]].add(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in inner
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    out = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(talks[c]) == len(node)))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(inner[node]), leaves[node], saved[node],
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("band", [2, 3, 16])
def test_tree_equals_trying_all_prefixes(spark, band):
    """Shared beginnings, long chains, copies, turns without role or text, and conversations without turns. All turns are made up."""
    rng = random.Random(band)
    talks = {7: [], 9000: []}
    for conv in range(10, 90):
        start = list(rng.choice(list(talks.values())))[:rng.randrange(12)]
        talks[conv] = start + [(rng.choice(["user", ""]), rng.choice(["", "é", "ab", "abc"])) for _ in range(rng.randrange(4))]
    talks |= {100 + 5000 * i: talks[20] for i in range(30)}
    rows = [(c, None if i == 0 else i, r or None, t or None, "x") for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, key string")
    everyone = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = prefix_tree.build(turns, everyone, band).collect()
    assert max(len(t) for t in talks.values()) > 6
    assert {tuple(r) for r in found} == plain(talks) and len(found) == len(plain(talks))


def test_small_trees(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_tree.build(turns).count() == 0
    alone = prefix_tree.build(turns, spark.createDataFrame([(3,)], "conv_id long")).collect()
    assert {tuple(r) for r in alone} == plain({3: []})
