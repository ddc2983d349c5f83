"""Pack tokenized documents into sequences of one length with little padding.

Documents are cut into pieces: full ones of the sequence's length and a shorter rest. Only the histogram of piece
lengths goes to the driver (at most one row for each length). There, lengths are placed longest first, each
into the open pattern that holds the fewest ids so far, and a pattern carries the number of sequences that follow
it. Work and memory depend on the distinct lengths, not on the number of documents. Pieces then find their place by
their rank among the pieces of equal length.

Null texts count as empty; every document has at least its end id. Repeated rows are packed each. Row order
and equal lengths need no tie rule: ranks follow the written piece table. An empty table gives no sequences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from tallyhouse.llm.files import work_folder
from tallyhouse.llm.subwords import encoder

RANK_BITS = np.int64(44)


def pack_histogram(histogram: Mapping[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Packing patterns as (sequences that follow it, lengths placed in it)."""
    open_by_room: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, found in open_by_room.items() if found), default=0)
            if room < length:
                # A new pattern takes as many of this length as fit, since each would find it the emptiest.
                fit = min(left, capacity // length)
                room, count, pattern, added = capacity, left // fit, [], [length] * fit
            else:
                count, pattern = open_by_room[room].pop()
                added = [length]
                if count > left:
                    open_by_room[room].append((count - left, pattern))
                    count = left
            open_by_room[room - sum(added)].append((count, pattern + added))
            left -= count * len(added)
    return [x for found in open_by_room.values() for x in found]


class Places:
    """Where the piece of a given length and rank goes."""

    def __init__(self, patterns: list[tuple[int, list[int]]]):
        taken: dict[int, int] = defaultdict(int)
        keys, sequences, offsets, first = [], [], [], 0
        for count, lengths in patterns:
            at = 0
            for length in lengths:
                keys.append((length << int(RANK_BITS)) + taken[length])
                sequences.append(first - taken[length])
                offsets.append(at)
                taken[length] += count
                at += length
            first += count
        order = np.argsort(np.array(keys, np.int64))
        self.keys, self.sequences, self.offsets = (np.array(x, np.int64)[order] for x in (keys, sequences, offsets))

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slot = np.searchsorted(self.keys, (lengths.astype(np.int64) << RANK_BITS) + ranks, side="right") - 1
        return self.sequences[slot] + ranks, self.offsets[slot]


PIECES = "part int, rank long, doc_id long, start long, length int, doc_tokens long, ids binary"


def cut(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` ids, each with its rank among the pieces of its length in its task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, part, seen = encoder(tokenizer), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            ids, sizes = enc.encode(batch.column("text").to_pylist())
            stops = np.cumsum(sizes)
            ids = np.insert(ids.astype("<u4"), stops, end_id)
            sizes = sizes + 1
            firsts = np.cumsum(sizes) - sizes
            count = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), count)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * capacity
            length = np.minimum(sizes[doc] - start, capacity)
            order = np.argsort(length, kind="stable")
            among = np.arange(len(order)) - np.searchsorted(length[order], length[order])
            rank = np.empty(len(order), np.int64)
            rank[order] = among + seen[length[order]]
            seen += np.bincount(length, minlength=capacity + 1)
            at = firsts[doc] + start
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(doc), part, np.int32)), pa.array(rank), batch.column("doc_id").take(pa.array(doc)),
                 pa.array(start), pa.array(length.astype(np.int32)), pa.array(sizes[doc]),
                 pa.array([ids[a:b].tobytes() for a, b in zip(at, at + length)], pa.binary())],
                ["part", "rank", "doc_id", "start", "length", "doc_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, PIECES)


def pack(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048) -> DataFrame:
    """One row for each piece of ``docs`` (doc_id, text) with the sequence and offset it takes.

    Returns doc_id, start, length, doc_tokens, sequence_id, offset and ``ids`` (unsigned 32-bit, little-endian).
    """
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "packing")
    cut(docs, tokenizer, end_id, capacity).write.option("compression", "zstd").parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    groups = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places(pack_histogram(histogram, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.find(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "length", "doc_tokens", "ids")), pa.array(sequence), pa.array(offset)],
                ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"])

    ranked = pieces.join(groups, ["part", "length"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    return ranked.select("doc_id", "start", F.col("length").cast("long"), "doc_tokens", "ids", "rank").mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long")
