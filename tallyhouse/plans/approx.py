"""Approximate reports with stated error bounds, and a reproducible audit sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import month_start
from tallyhouse.params import LoadParams
from tallyhouse.plans import catalog, current
from tallyhouse.sources.extracts import OrderExtracts, read_extract

DEFAULT = LoadParams()

# HyperLogLog++ relative standard deviation; 5% is five standard deviations.
DISTINCT_RSD = 0.01
# Groups whose estimate is at most this are recounted exactly.
EXACT_BELOW = 200
# Goods that the frequent-items sketch tracks: its error is at most 3.5 / 10000 = 0.035% of N.
HEAVY_COUNTERS = 10000
# At most 1 / 0.5% = 200 goods can reach the lower share.
HEAVY_GOODS = 200
HEAVY_SHARE, LIGHT_SHARE = 0.01, 0.005
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_month(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    """Distinct known customers per marketplace and month, within 5%; small groups exact."""
    p = current.postings(OrderExtracts.read(spark, root), params.since).where(F.col("customerId") != -1)
    p = p.withColumn("month", month_start(F.col("fromD")))
    est = p.groupBy("marketplace", "month").agg(
        F.approx_count_distinct("customerId", DISTINCT_RSD).alias("approx"),
        F.count(F.lit(1)).alias("postings"),
    )
    small = est.where(F.col("approx") <= EXACT_BELOW).select("marketplace", "month")
    exact = (
        p.join(small, ["marketplace", "month"], "left_semi")
        .groupBy("marketplace", "month")
        .agg(F.count_distinct("customerId").alias("exact"))
    )
    return est.join(exact, ["marketplace", "month"], "left").select(
        "marketplace", "month",
        F.coalesce(F.col("exact"), F.col("approx")).cast("double").alias("approx_customers"),
        "postings",
    )


def approx_heavy_goods(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    """Goods on at least 1% of sold lines (none under 0.5%), counts within 0.1% of N."""
    sold = current.sold_lines(OrderExtracts.read(spark, root), params.since).where(F.col("goodId").isNotNull())
    top = sold.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(goodId, {HEAVY_GOODS}, {HEAVY_COUNTERS})").alias("top"))
    found = top.select("n", F.inline("top").alias("goodId", "est_lines"))
    return found.where(F.col("est_lines") >= F.lit((HEAVY_SHARE + LIGHT_SHARE) / 2) * F.col("n")).select(
        "goodId", "est_lines", (F.col("est_lines") / F.col("n")).alias("est_share"))


def approx_unit_price_quantiles(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    """Median, 90th and 99th percentile unit price per product type, rank error under 1%."""
    sold = current.sold_lines(OrderExtracts.read(spark, root), params.since).where(F.col("count") > 0)
    dims = catalog.publish_dimension(
        catalog.stage_records(read_extract(spark, root, "marking_feed"), catalog.MARKINGS), params.since, params.load_ts
    ).select(F.col("id").alias("goodId"), "typeName")
    priced = sold.join(dims, "goodId").withColumn(
        "unit_price", F.col("totalPrice").cast("double") / F.col("count")
    )
    q = priced.groupBy("typeName").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx("unit_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select("typeName", "n_lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def sample_flag(marketplace: F.Column, key: F.Column, seed: int, rate: float) -> F.Column:
    """True for a fixed pseudo-random share ``rate`` of keys, decided by hashing alone."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), marketplace, key), F.lit(1_000_000))
    return bucket < F.lit(int(round(rate * 1_000_000)))


def audit_sample_postings(spark: SparkSession, root: str, params: LoadParams = DEFAULT,
                          seed: int = 42, rate: float = 0.01) -> DataFrame:
    """A reproducible 1% sample of current postings with their line counts and totals.

    Whether a posting is chosen depends only on (marketplace, id, seed), so
    reruns and any data split choose the same postings.
    """
    ex = OrderExtracts.read(spark, root)
    chosen = current.postings(ex, params.since).where(sample_flag(F.col("marketplace"), F.col("id"), seed, rate))
    chosen = chosen.select("marketplace", "id", month_start(F.col("fromD")).alias("month"))
    lines = current.staged_lines(ex, params.since).select("marketplace", F.col("orderId").alias("id"), "totalPrice")
    per_posting = lines.join(chosen.select("marketplace", "id"), ["marketplace", "id"], "left_semi").groupBy(
        "marketplace", "id"
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("totalPrice").cast("double")).alias("lines_total"))
    return chosen.join(per_posting, ["marketplace", "id"], "left").select(
        "marketplace", "id", "month",
        F.coalesce(F.col("lines"), F.lit(0).cast("bigint")).alias("lines"),
        F.coalesce(F.col("lines_total"), F.lit(0.0)).alias("lines_total"),
    )
