"""Connected components of an edge table, without bringing any of it to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with, for each node of ``edges`` (a, b).

    Every round links each node's larger neighbours, then its smaller ones, to its smallest neighbour. Rounds are
    written to ``folder``; the work ends when a round changes nothing. Smallest roots are left out.
    """
    spark = edges.sparkSession

    def settled(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ordered, before, turn = settled(ordered, "edges-0"), None, 0
    while (now := state(ordered)) != before:
        before, turn = now, turn + 1
        both = ordered.unionByName(ordered.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                               F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                 .select("e.*").where("a <> b").distinct())
        ordered = settled(small, f"edges-{turn}")
    return ordered.select(F.col("a").alias("node"), F.col("b").alias("root"))
