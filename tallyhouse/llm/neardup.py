"""Group documents whose word shingles overlap by a given share.

Texts with equal shingle sets are grouped first and go on as one set. Each set keeps compressed min-hash registers (leading
zeros and a few mantissa bits); bands of registers put similar sets in common buckets.

Comparing all sets of a bucket would take the square of its size, so sets are compared in three steps, each of which joins what
it finds into components before the next:

1. each set with the leader of its buckets that comes first in a random order,
2. each set with the other leaders of its buckets, where the two are in different components,
3. in buckets that still hold several components, all sets at once by their common shingles, in blocks.

In the first two steps, pairs whose registers estimate a far too low similarity are dropped. All others are confirmed on their full
shingle sets. The third step compares full sets itself and returns only the links that join components, at most one less than
a block has of them. The chance that no band joins two sets at the threshold is about 1 in 200,000.

Null and empty texts have no shingles and are linked with nothing. Rows with one doc_id count as one document; rows with a null
doc_id have no component. Repeated rows fall into one group. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tallyhouse.llm.components import components
from tallyhouse.llm.files import work_folder
from tallyhouse.llm.shingles import REGISTERS, estimate, jaccard, mix, registers, shingle_set

BLOCK = 1024
SETS = "doc_id long, text_hash long, n long, high long, low long, small binary, large binary"


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Size, hash and registers of each text's shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, high, low, small, large = [], [], [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), width)
                sizes.append(len(found))
                high.append(found.sum(dtype=np.uint64))
                low.append(mix(found).sum(dtype=np.uint64))
                a, b = registers(found)
                small.append(a)
                large.append(b)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                 *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in (high, low)), pa.array(small, pa.binary()),
                 pa.array(large, pa.binary())], ["doc_id", "text_hash", "n", "high", "low", "small", "large"])

    return docs.mapInArrow(run, SETS)


def _matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows that have registers, and these as a matrix."""
    rows = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
    joined = b"".join(column.take(pa.array(rows)).to_pylist())
    return rows, np.frombuffer(joined, np.uint16).reshape(-1, REGISTERS)


def buckets(sets: DataFrame) -> DataFrame:
    """``bucket`` and ``node`` for each band of each set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column("node").to_numpy()
            for kind, name in enumerate(("small", "large")):
                rows, found = _matrix(batch.column(name))
                bands = np.ascontiguousarray(found).view(np.uint64)
                salt = np.arange(bands.shape[1], dtype=np.uint64) * np.uint64(2) + np.uint64(kind + 1)
                keys = mix(mix(bands) + salt * np.uint64(0x9E3779B97F4A7C15))
                yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)),
                                                  pa.array(np.repeat(nodes[rows], bands.shape[1]))], ["bucket", "node"])

    return sets.select("node", "small", "large").mapInArrow(run, "bucket long, node long")


def _similar(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs whose registers estimate a similarity of ``least`` or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = np.zeros(batch.num_rows)
            for name in ("small", "large"):
                (i, x), (j, y) = _matrix(batch.column(f"{name}_a")), _matrix(batch.column(f"{name}_b"))
                both, p, q = np.intersect1d(i, j, return_indices=True)
                best[both] = np.maximum(best[both], estimate((x[p] == y[q]).mean(axis=1)))
            yield batch.filter(pa.array(best >= least)).select(["a", "b"])

    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("small").alias(f"small_{name}"), F.col("large").alias(f"large_{name}"))

    return pairs.join(side("b"), "b").join(side("a"), "a").select(
        "a", "b", "small_a", "small_b", "large_a", "large_b").mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap by ``percent`` or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, None
        for batch in batches:
            keep = []
            for b, x, y in zip(batch.column("b").to_pylist(), batch.column("text_a"), batch.column("text_b")):
                if b != last:
                    last, held = b, shingle_set(y.as_py(), width)
                both, union = jaccard(shingle_set(x.as_py(), width), held)
                keep.append(100 * both >= percent * union)
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    texts = texts.join(pairs.select(F.explode(F.array("a", "b")).alias("node")), "node", "left_semi")
    a, b = (texts.select(F.col("node").alias(n), F.col("text").alias(f"text_{n}")) for n in "ab")
    rows = pairs.join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b")
    return rows.mapInArrow(run, "a long, b long")


def _texts(nodes: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """``node`` and ``text`` of some sets."""
    wanted = sets.join(nodes, "node").select("node", F.col("node").alias("doc_id"), "text_hash")
    return docs.join(wanted, ["doc_id", "text_hash"]).dropDuplicates(["node"]).select("node", "text")


def _contested(members: DataFrame) -> DataFrame:
    """The members (bucket, node, root) of buckets that hold several components, dealt into pairs of blocks ``i``, ``j``.

    A task never holds more than two blocks, however large the bucket is.
    """
    sizes = members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("top"), F.count("*").alias("n"))
    open_buckets = sizes.where("low <> top").select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    rows = members.join(open_buckets, "bucket").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return rows.select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "root")


def _full_sets(texts: DataFrame, width: int) -> DataFrame:
    """``node`` and its shingle hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(t.as_py(), width).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.binary())], ["node", "shingles"])

    return texts.mapInArrow(run, "node long, shingles binary")


def common_counts(found: list[np.ndarray]) -> np.ndarray:
    """How many values each two of some sets have in common, from the values that occur in more than one."""
    owner = np.repeat(np.arange(len(found)), [len(x) for x in found])
    _, place, times = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    shared = times > 1
    column, keep = np.cumsum(shared) - 1, shared[place]
    owner, column = owner[keep], column[place[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(found), len(found)), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        has = np.zeros((len(found), 4096), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        common += has @ has.T
    return common


def joining_links(near: np.ndarray, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of roots that connect the same components as all pairs of ``near`` do, without a circle.

    ``near`` tells which sets are similar, ``root`` names the component of each.
    """
    names, own = np.unique(root, return_inverse=True)
    i, j = np.nonzero(near & (own[:, None] > own))
    pairs = np.unique(own[i].astype(np.int64) * len(names) + own[j])
    above, links = list(range(len(names))), []

    def top(x: int) -> int:
        while above[x] != x:
            above[x] = above[above[x]]
            x = above[x]
        return x

    for a, b in zip(*(x.tolist() for x in np.divmod(pairs, len(names)))):
        high, low = top(a), top(b)
        if high != low:
            above[max(high, low)] = min(high, low)
            links.append((a, b))
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return names[a], names[b]


def _rivals(contested: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links (between roots) that join the components of a bucket whose sets overlap by ``percent`` or more."""
    def run(group: pa.Table) -> pa.Table:
        root = group.column("root").to_numpy()
        a = b = np.zeros(0, np.int64)
        if (root != root[0]).any():
            found = [np.frombuffer(x.as_py(), np.uint64) for x in group.column("shingles")]
            sizes = np.array([len(x) for x in found])
            common = common_counts(found)
            a, b = joining_links(100 * common >= percent * (sizes[:, None] + sizes - common), root)
        return pa.table({"a": a, "b": b})

    return contested.join(full, "node").groupBy("bucket", "i", "j").applyInArrow(run, "a long, b long").distinct()


def group_documents(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id of the group, for each row of ``docs``."""
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "near-duplicates")
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))

    def settled(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    marks = settled(signatures(docs, width), "signatures")
    first = F.min(F.struct("doc_id", "text_hash"))
    sets = settled(marks.where("n > 0 and doc_id is not null").groupBy("n", "high", "low").agg(
        first.alias("first"), F.first("small").alias("small"), F.first("large").alias("large")).select(
        "n", "high", "low", F.col("first.doc_id").alias("node"), F.col("first.text_hash").alias("text_hash"), "small", "large"), "sets")

    least = percent / 100 - 5 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
    order = F.struct(F.xxhash64("node").alias("order"), "node")
    leaders = buckets(sets).groupBy("bucket").agg(F.min(order).alias("leader"), F.count("*").alias("n")).where("n > 1")
    pairs = settled(buckets(sets).join(leaders, "bucket").where("node <> leader.node").select(
        F.col("node").alias("a"), "leader").distinct(), "pairs")
    pairs_b = pairs.select("a", F.col("leader.node").alias("b"))
    # The only texts that later steps read: those of sets that share a bucket.
    texts = settled(_texts(pairs_b.select(F.explode(F.array("a", "b")).alias("node")).distinct(), sets, docs), "texts")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        near = settled(_similar(pairs, sets, least), f"similar-{name}")
        return settled(_confirmed(near, texts, width, percent), f"links-{name}")

    links = confirmed(pairs.groupBy("a").agg(F.min("leader").alias("leader")).select("a", F.col("leader.node").alias("b")), "first")
    roots = components(links, f"{folder}/components-1")

    def root(name: str) -> DataFrame:
        return roots.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}"))

    apart = pairs_b.join(root("a"), "a", "left").join(root("b"), "b", "left").where(
        F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
    links = confirmed(apart, "leaders")
    roots = components(roots.toDF("a", "b").unionByName(links), f"{folder}/components-2")
    placed = sets.select("node").join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))
    shared = buckets(sets).join(leaders.select("bucket"), "bucket").join(placed, "node")
    contested = settled(_contested(shared), "contested")
    full = settled(_full_sets(texts.join(contested, "node", "left_semi"), width), "full-sets")
    links = settled(_rivals(contested, full, percent), "links-rivals")
    roots = components(roots.toDF("a", "b").unionByName(links), f"{folder}/components-3")

    grouped = sets.join(roots, "node", "left").select("n", "high", "low", F.coalesce("root", "node").alias("root"))
    out = marks.join(grouped, ["n", "high", "low"], "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return out.select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))


def keep_one(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without near copies of others: one row of each group, that with the smallest doc_id."""
    found = group_documents(docs, **options)
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    named = docs.select(F.struct("*").alias("doc"))
    known = named.join(kept, F.col("doc.doc_id") == F.col("kept_id")).dropDuplicates(["kept_id"]).select("doc.*")
    return known.unionByName(docs.where("doc_id is null"))
