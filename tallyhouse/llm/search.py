"""Rank the documents of a corpus for each test item by the terms that they share.

A first pass writes, for each document, its length and how often it holds each term of the items. Totals over these
rows give the weight of each term. A second pass ranks: for an item, bit operations give each document the mask of
the item's terms that it holds, and documents with equal masks form a group. No document of a group can score more
than its terms do in the document that suits each best. Groups are scored in the order of that limit, until it
falls below the worst of the best documents found so far. So the result is exact, and most documents are never scored.

Null and empty texts hold no terms and match nothing. Repeated rows rank one after the other. Items without a term,
or whose terms occur nowhere, return no rows; rows with equal item ids are items of their own. Empty tables give an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tallyhouse.llm import items as test_items
from tallyhouse.llm.files import work_folder

NO_ID = np.iinfo(np.int64).min
FIRST = 64  # documents that are scored at least before the limit is looked at again


def postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (words), ``terms`` (sorted numbers of those with one) and ``times`` (how often each occurs)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = test_items.numbered(batch.column("text"), numbers)
            row = np.repeat(np.arange(len(sizes)), sizes)[ids >= 0]
            keys, times = np.unique(row * len(numbers) + ids[ids >= 0], return_counts=True)
            row, terms = np.divmod(keys, max(len(numbers), 1))
            cuts = np.searchsorted(row, np.arange(len(sizes) + 1))
            packed = ([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for x in (terms.astype(np.int32), times.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), *(pa.array(x, pa.binary()) for x in packed)],
                                             ["doc_id", "n", "terms", "times"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n long, terms binary, times binary")


def document_counts(rows: DataFrame) -> DataFrame:
    """In how many documents each term occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=len(total))
            found[:len(total)] += total
            total = found
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["term", "n"])

    return rows.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


class Best:
    """The ``k`` best documents of one item so far."""

    def __init__(self, k: int):
        self.k, self.scores, self.docs = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def limit(self) -> int:
        """A document with a lower score can no longer be among them."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.append(self.scores, scores[scores > 0]), np.append(self.docs, docs[scores > 0])
        order = np.lexsort((docs, -scores))[:self.k]
        self.scores, self.docs = scores[order], docs[order]


class Block:
    """Some documents with what each of their terms is worth in them."""

    def __init__(self, batch: pa.RecordBatch, terms: int, documents: int, words: int):
        packed = batch.column("terms").to_pylist()
        self.docs = batch.column("doc_id").fill_null(NO_ID).to_numpy()
        self.terms = terms
        row = np.repeat(np.arange(len(packed)), [len(p) // 4 for p in packed])
        term = np.frombuffer(b"".join(packed), np.int32).astype(np.int64)
        times = np.frombuffer(b"".join(batch.column("times").to_pylist()), np.int32).astype(np.int64)
        length = 10 + 90 * batch.column("n").to_numpy() * documents // max(words, 1)
        self.worth = 1_000_000_000 * times // (1000 * times + 8 * length[row])
        self.keys = row * terms + term  # in order, as both were written in order
        self.most = np.zeros(terms, np.int64)
        np.maximum.at(self.most, term, self.worth)
        order = np.argsort(term, kind="stable")
        self.holders, self.cuts = row[order], np.searchsorted(term[order], np.arange(terms + 1))

    def masks(self, wanted: np.ndarray) -> np.ndarray:
        """For each document, one bit for each wanted term that it holds, in words of 64 bits."""
        masks = np.zeros((len(self.docs), -(-len(wanted) // 64)), np.uint64)
        for i, term in enumerate(wanted):
            masks[self.holders[self.cuts[term]:self.cuts[term + 1]], i // 64] |= np.uint64(1 << i % 64)
        return masks

    def scores(self, rows: np.ndarray, wanted: np.ndarray, weights: np.ndarray) -> np.ndarray:
        keys = rows[:, None] * self.terms + wanted
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.worth[at], 0) @ weights

    def search(self, wanted: np.ndarray, weights: np.ndarray, best: Best) -> None:
        masks = self.masks(wanted)
        rows = np.flatnonzero(masks.any(axis=1))
        if not len(rows):
            return
        masks = masks[rows]
        if masks.shape[1] == 1:
            groups, group = np.unique(masks[:, 0], return_inverse=True)
            groups = groups[:, None]
        else:
            groups, group = np.unique(masks, axis=0, return_inverse=True)
        held = np.unpackbits(np.ascontiguousarray(groups).view(np.uint8), axis=1, bitorder="little")[:, :len(wanted)]
        limits = held @ (weights * self.most[wanted])
        order = np.argsort(-limits, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        turn = np.argsort(place[group.reshape(-1)], kind="stable")
        rows, limits = rows[turn], limits[group.reshape(-1)[turn]]
        at = 0
        while at < len(rows) and limits[at] >= best.limit:
            # Whole groups: up to the last document with the same limit.
            end = int(np.searchsorted(-limits, -limits[min(at + FIRST, len(rows)) - 1], side="right"))
            best.add(self.scores(rows[at:end], wanted, weights), self.docs[rows[at:end]])
            at = end


def search(docs: DataFrame, items: DataFrame, k: int = 10, block_words: int = test_items.BLOCK_WORDS) -> DataFrame:
    """The ``k`` documents with the highest scores for each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` has doc_id and text, ``items`` has item_id and text. Equal scores go by ascending doc_id. Items beyond one block are searched for in
    passes of their own.
    """
    folder = work_folder(docs.sparkSession, "lexical-search")
    terms = F.array_distinct(test_items.word_array(F.col("text")))
    wanted = items.select("item_id", terms.alias("words")).where(F.size("words") > 0)
    found = [_block(docs, block, k, f"{folder}/block-{n}") for n, block in enumerate(test_items.blocks(wanted, block_words))]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    names = dict(items.dtypes)
    return reduce(DataFrame.unionByName, found).select(F.col("item_id").cast(names["item_id"]), "rank", "doc_id", "score")


def _block(docs: DataFrame, items: list, k: int, folder: str) -> DataFrame:
    spark, numbers = docs.sparkSession, {}
    wanted = [np.array([numbers.setdefault(w.encode(), len(numbers)) for w in item.words], np.int64) for item in items]
    postings(docs, numbers).write.option("compression", "zstd").parquet(folder)
    rows = spark.read.parquet(folder)
    total = rows.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("words")).first()
    documents, words = total.documents, total.words or 0
    # At most one row for each term of the block.
    holders = {r.term: r.n for r in document_counts(rows).collect()}
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(numbers))], np.int64)
    weights = [weight[terms] for terms in wanted]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in wanted]
        for batch in batches:
            block = Block(batch, len(numbers), documents, words)
            if len(block.keys):
                for terms, weight, found in zip(wanted, weights, best):
                    block.search(terms, weight, found)
        item = np.repeat(np.arange(len(best)), [len(b.docs) for b in best])
        docs = np.concatenate([b.docs for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(docs, mask=docs == NO_ID), pa.array(np.concatenate([b.scores for b in best]))], ["item", "doc_id", "score"])

    ranked = rows.mapInArrow(run, "item long, doc_id long, score long").withColumn(
        "rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")).cast("int")).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, None if r.item_id is None else str(r.item_id)) for i, r in enumerate(items)], "item long, item_id string")
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")
