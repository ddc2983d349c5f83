"""Token ids of a corpus in compressed binary files, in document order.

A store is a folder with three parts: ``files`` holds the encoded blocks, ``blocks`` (Parquet) says where each
block lies, and ``frequencies`` (Parquet) is the table that all blocks share. A block holds whole documents with
their ids and lengths, so blocks decode in parallel and in any order.

Rows with a null text count as empty texts. Rows with equal or null document ids are all kept; they follow each
other, ordered by text. An empty table gives a store without blocks.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tallyhouse.llm.files import new_file, open_file
from tallyhouse.llm.rans import FrequencyTable, decode_block, encode_block
from tallyhouse.llm.subwords import encoder

BLOCK_TOKENS = 1 << 20
INDEX = struct.Struct("<II")  # documents of the block, bytes of their index


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``ids`` (packed unsigned integers, ``end_id`` last) of every row.

    Ids take two bytes each where the vocabulary allows it, else four.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer)
        kind = id_type(enc.vocabulary)
        for batch in batches:
            ids, sizes = enc.encode(batch.column("text").to_pylist())
            ids, ends = ids.astype(kind), np.cumsum(sizes)
            last = np.array([end_id], kind).tobytes()
            packed = [ids[a:b].tobytes() + last for a, b in zip(ends - sizes, ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(packed, pa.binary())],
                ["doc_id", "text_hash", "ids"])

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, ids binary")


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def token_counts(tokens: DataFrame, kind: str) -> DataFrame:
    """How often each token id occurs; each task adds up its own rows first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind))
            if len(found) > len(total):
                total, found = found.astype(np.int64), total
            total[:len(found)] += found
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["token", "n"])

    return tokens.select("ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def write_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, block_tokens: int = BLOCK_TOKENS) -> None:
    """Tokenize ``docs`` (doc_id, text) and write them to ``folder`` in ascending order of doc_id."""
    spark = docs.sparkSession
    tokenize(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")
    kind = id_type(encoder(tokenizer).vocabulary)
    token_counts(tokens, kind).write.parquet(f"{folder}/frequencies")
    table = _table(spark, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, where, file, at, rows = TaskContext.get().partitionId(), None, None, 0, []
        for doc_ids, ids in _blocks(batches, kind, block_tokens):
            if file is None:
                where, file = new_file(f"{folder}/files", f"ids-{part:06d}", ".rans")
            data = _pack(doc_ids, ids, table)
            file.write(data)
            rows.append({"part": part, "block": len(rows), "path": where, "at": at, "bytes": len(data),
                         "checksum": crc32(data), "tokens": sum(map(len, ids))})
            at += len(data)
        if file is not None:
            file.close()
        yield pa.RecordBatch.from_pylist(rows, schema=BLOCK_SCHEMA)

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text_hash")
    ordered.select("doc_id", "ids").mapInArrow(run, BLOCK_DDL).write.parquet(f"{folder}/blocks")


BLOCK_DDL = "part int, block int, path string, at long, bytes long, checksum long, tokens long"
BLOCK_SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("path", pa.string()), ("at", pa.int64()),
                          ("bytes", pa.int64()), ("checksum", pa.int64()), ("tokens", pa.int64())])


def _table(spark: SparkSession, folder: str) -> FrequencyTable:
    """The shared table: at most one row for each entry of the vocabulary."""
    rows = spark.read.parquet(f"{folder}/frequencies").collect()
    counts = np.zeros(max((r.token for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r.token] = r.n
    return FrequencyTable(counts)


def _blocks(batches: Iterator[pa.RecordBatch], kind: str, most: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Whole documents in order, gathered until a block has ``most`` ids."""
    doc_ids, ids, n = [], [], 0
    for batch in batches:
        for doc_id, packed in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
            doc_ids.append(doc_id)
            ids.append(np.frombuffer(packed.as_py(), kind))
            n += len(ids[-1])
            if n >= most:
                yield doc_ids, ids
                doc_ids, ids, n = [], [], 0
    if doc_ids:
        yield doc_ids, ids


def _pack(doc_ids: list, ids: list[np.ndarray], table: FrequencyTable) -> bytes:
    given = np.array([i is not None for i in doc_ids])
    index = b"".join([given.astype("<u1").tobytes(), np.array([i or 0 for i in doc_ids], "<i8").tobytes(),
                      np.array([len(i) for i in ids], "<i8").tobytes()])
    return INDEX.pack(len(ids), len(index)) + index + encode_block(np.concatenate(ids).astype(np.uint32), table)


def _unpack(data: bytes, table: FrequencyTable) -> tuple[list, np.ndarray, np.ndarray]:
    n, size = INDEX.unpack_from(data)
    given = np.frombuffer(data, "<u1", n, INDEX.size)
    doc_ids = np.frombuffer(data, "<i8", n, INDEX.size + n)
    lengths = np.frombuffer(data, "<i8", n, INDEX.size + 9 * n)
    return [int(d) if g else None for d, g in zip(doc_ids, given)], lengths, decode_block(data[INDEX.size + size:], table)


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids`` (unsigned 32-bit, little-endian)."""
    table = _table(spark, folder)
    blocks = spark.read.parquet(f"{folder}/blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each written file here, so the single ordered window stays small.
    parts = (blocks.groupBy("part").agg(F.sum("tokens").alias("tokens"))
             .select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start")))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = (blocks.withColumn("start", F.coalesce(F.sum("tokens").over(within), F.lit(0)))
              .join(parts, "part").withColumn("start", F.col("start") + F.col("part_start")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as file:
                    file.seek(row["at"])
                    data = file.read(row["bytes"])
                if crc32(data) != row["checksum"]:
                    raise ValueError(f"{row['path']}: the block at {row['at']} is damaged")
                doc_ids, lengths, ids = _unpack(data, table)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(row["start"] + ends - lengths), pa.array(lengths),
                     pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(ends - lengths, ends)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    # A fixed number of tasks: by their size, the rows that name the blocks would all go to one.
    tasks = -(-blocks.count() // 4) or 1
    spread = placed.select("path", "at", "bytes", "checksum", "start").repartition(tasks, "path", "at")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
