"""Nearest neighbours by cosine, found by counting collisions on single projections.

Vectors are dealt into blocks. A block keeps, for each of many random directions, its vectors in order of their projection. A
query opens a window around its own projection in each order and widens all of them step by step. A vector that lies in
enough windows is verified by its exact cosine. The search in a block ends once the windows are as wide as the distance
of the worst neighbour found: any nearer vector would have collided by then, but for a small chance.

Vectors that are null, empty, zero or hold null or non-finite values take no part; vectors of different lengths are not compared. A
vector is no neighbour of a query with its own id. Equal similarities are ordered by id. With fewer candidates than asked for, all
are returned.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

BLOCK, QUERIES = 8192, 2048
DIRECTIONS, ENOUGH = 96, 0.58
NARROWEST, WIDEN = 0.2, 1.35
FOUND = "query_id long, vec_id long, score double"


class Index:
    """The sorted projections of one block."""

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        self.vectors = vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], DIRECTIONS))
        projected = (vectors / self.norms[:, None]) @ self.directions
        self.order = np.argsort(projected, axis=0).T.copy()
        self.sorted = np.take_along_axis(projected.T, self.order, axis=1)

    def search(self, query: np.ndarray, skip: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``most`` nearest vectors, all ties with the last included."""
        norm = np.sqrt((query * query).sum())
        centre = (query / norm) @ self.directions
        low = np.array([np.searchsorted(s, c) for s, c in zip(self.sorted, centre)])
        high, hits = low.copy(), np.zeros(len(self.vectors), np.int64)
        score, width = np.full(len(self.vectors), -np.inf), NARROWEST
        waiting, threshold = ~skip, math.ceil(ENOUGH * DIRECTIONS)
        while True:
            left = [np.searchsorted(s, c - width) for s, c in zip(self.sorted, centre)]
            right = [np.searchsorted(s, c + width, side="right") for s, c in zip(self.sorted, centre)]
            new = [part for o, a, b, c, d in zip(self.order, left, low, high, right) for part in (o[a:b], o[c:d])]
            hits += np.bincount(np.concatenate(new), minlength=len(hits))
            low, high = np.array(left), np.array(right)
            near = np.flatnonzero(waiting & (hits >= threshold))
            waiting[near] = False
            score[near] = (self.vectors[near] * query).sum(axis=1) / (self.norms[near] * norm)
            done = np.flatnonzero(score > -np.inf)
            worst = np.partition(score[done], len(done) - most)[len(done) - most] if len(done) >= most else -np.inf
            if not waiting.any() or width >= math.sqrt(max(0.0, 2 - 2 * worst)):
                best = done[score[done] >= worst]
                return best, score[best]
            width *= WIDEN


def search(vectors: DataFrame, is_query, most: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``most`` nearest vectors of each query.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on its rows.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                          F.size("embedding").alias("length")).where(~odd & (F.col("length") > 0) & F.exists("vector", lambda x: x != 0))
    total = rows.agg(F.count("*").alias("n"), F.count(F.when(F.col("asks"), 1)).alias("q")).first()
    blocks, parts = max(1, -(-total["n"] // BLOCK)), max(1, -(-total["q"] // QUERIES))

    def dealt(into: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(into)), F.lit(into)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    data = rows.select("length", dealt(blocks).alias("block"), "vec_id", "vector", every(parts).alias("part"))
    queries = rows.where("asks").dropDuplicates(["vec_id"]).select("length", dealt(parts).alias("part"), "vec_id", "vector", every(blocks).alias("block"))

    def run(block: pa.Table, asked: pa.Table) -> pa.Table:
        def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
            values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
            return table.column("vec_id").to_numpy(), values.reshape(table.num_rows, -1)

        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if block.num_rows and asked.num_rows:
            ids, x = arrays(block)
            index = Index(x)
            for query_id, query in zip(*arrays(asked)):
                at, score = index.search(query, ids == query_id, most)
                keep = np.lexsort((ids[at], -score))[:most]
                found.append((np.full(len(keep), query_id), ids[at][keep], score[keep]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    keys = ["length", "block", "part"]
    near = data.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(run, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
