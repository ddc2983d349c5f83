"""Mix sources to target shares by repeating and dropping whole documents.

Each source gets a target number of words. Its repetition rate is that target over its own words: every document is
taken floor(rate) times, and once more if a draw seeded by its hash falls below the rate's fraction.

Independent draws miss the target by chance, most of all in a source with few or very uneven documents. So several
seeds are tried per source in one aggregation, and the source keeps the one whose words come nearest its target. Each
document's chance stays the fraction, and the documents themselves are never shuffled.

Null sources form a source of their own, ordered last. A null or empty text has no words and is taken like any other
document of its source. Repeated rows are decided alike. Sources without words have target 0 and keep nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tallyhouse.llm.files import work_folder
from tallyhouse.llm.words import uniform, word_count

SEEDS = 32


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``target`` words for each row of ``sizes`` (source, words).

    Sources in code-point order take the weights in turn and divide ``share`` times all words by them. No target
    exceeds ``most`` times its source's words; what lies above is divided anew among the others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy()
    # With the k sources of smallest limit/weight at their limits, the rest share one level of words per weight;
    # the level that uses up the total exactly is the largest of these.
    tightest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    earlier, onward = tightest.rowsBetween(Window.unboundedPreceding, -1), tightest.rowsBetween(0, Window.unboundedFollowing)
    left = F.lit(share) * F.sum("words").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    return (sizes.withColumn("weight", turn[(F.row_number().over(order) - 1) % len(weights)])
            .withColumn("limit", F.lit(float(most)) * F.col("words"))
            .withColumn("level", left / F.sum("weight").over(onward))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "words", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def repetitions(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seeds: int = SEEDS) -> DataFrame:
    """For each row of ``docs`` (doc_id, text, source): ``doc`` (the row), ``size``, ``source_size``, ``target``, ``copies``.

    The per-source tables hold one row for each source. They are written first, so Spark knows their size and
    broadcasts them only if they are small.
    """
    spark, folder = docs.sparkSession, work_folder(docs.sparkSession, "mixing")

    def settled(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(F.struct("*").alias("doc"), F.col("source").cast("string").alias("of"),
                       word_count(F.col("text")).alias("size"))
    sizes = rows.groupBy(F.col("of").alias("source")).agg(F.sum("size").alias("words"))
    rate = F.when(F.col("words") > 0, F.col("target") / F.col("words")).otherwise(0.0)
    targets = settled(source_targets(sizes, weights, share, most)
                      .withColumn("whole", F.floor(rate)).withColumn("fraction", rate - F.floor(rate)), "targets")

    def draw(seed):
        return uniform(seed, F.col("doc.doc_id"), F.col("size"))

    joined = rows.join(targets, F.col("of").eqNullSafe(F.col("source")))
    tried = joined.groupBy("source").agg(
        F.first("target").alias("aim"), F.first(F.col("whole") * F.col("words")).alias("base"),
        *[F.sum(F.when(draw(F.lit(k)) < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"s{k}") for k in range(seeds)])
    misses = F.array(*[F.struct(F.abs(F.col("base") + F.col(f"s{k}") - F.col("aim")).alias("miss"), F.lit(k).alias("seed"))
                       for k in range(seeds)])
    chosen = settled(tried.select("source", F.array_min(misses)["seed"].alias("seed")), "seeds")
    plan = settled(targets.alias("t").join(chosen.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")))
                   .select("t.*", "seed"), "plan")
    copies = F.col("whole") + (draw(F.col("seed")) < F.col("fraction")).cast("long")
    return rows.join(plan, F.col("of").eqNullSafe(F.col("source"))).select(
        "doc", "size", F.col("words").alias("source_size"), "target", copies.alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it, with unchanged columns."""
    taken = repetitions(docs, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
