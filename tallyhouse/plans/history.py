"""Version histories reconstructed from repeated extracts and feed responses.

Each history first reduces the raw rows to one version per (key, version
time) with a partially aggregated ``max(struct)``.  That collapses exact
repeats and conflicting copies before any shuffle, and bounds what a per-key
window then sorts by the number of distinct extract times of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.latest import latest_per_key
from tallyhouse.plans import catalog
from tallyhouse.plans.marketplaces import MARKETPLACES
from tallyhouse.sources.extracts import OrderExtracts, read_extract


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def versions_per_time(raw: DataFrame, key: str, time: str) -> DataFrame:
    """One version per (key, time): the greatest by the other columns, NULL lowest."""
    return latest_per_key(raw, [key, time], [])


def status_history(raw_orders: DataFrame, marketplace: str, status_col: str, detail_col: str | None) -> DataFrame:
    """Type-2 history of one marketplace's posting statuses, runs of equal status merged."""
    v = versions_per_time(raw_orders, "id", "extracted_at").select(
        "id", "extracted_at",
        F.col(status_col).alias("status_name"),
        (F.col(detail_col) if detail_col else F.lit(None).cast("string")).alias("status_detail"),
    )
    w = Window.partitionBy("id").orderBy("extracted_at")
    prev_name, prev_detail = F.lag("status_name").over(w), F.lag("status_detail").over(w)
    first = F.row_number().over(w) == 1
    starts = v.withColumn(
        "__start", first | ~(_same(F.col("status_name"), prev_name) & _same(F.col("status_detail"), prev_detail))
    ).where("__start")
    runs = starts.withColumn("valid_to", F.lead("extracted_at").over(w))
    return runs.select(
        F.lit(marketplace).alias("marketplace"), "id", F.col("extracted_at").alias("valid_from"), "valid_to",
        "status_name", "status_detail", F.col("valid_to").isNull().alias("is_current"),
    )


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    ex = OrderExtracts.read(spark, root)
    parts = [status_history(getattr(ex, m.orders), m.name, m.status_col, m.detail_col) for m in MARKETPLACES]
    return parts[0].unionByName(parts[1])


def status_transitions(history: DataFrame) -> DataFrame:
    """Counts of consecutive run pairs (from status, to status) per marketplace."""
    w = Window.partitionBy("marketplace", "id").orderBy("valid_from")
    pairs = history.select(
        "marketplace",
        F.col("status_name").alias("from_name"),
        F.col("status_detail").alias("from_detail"),
        F.lead("status_name").over(w).alias("to_name"),
        F.lead("status_detail").over(w).alias("to_detail"),
        F.lead("valid_from").over(w).alias("__next"),
    ).where(F.col("__next").isNotNull())
    return pairs.groupBy("marketplace", "from_name", "from_detail", "to_name", "to_detail").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    return status_transitions(order_status_history(spark, root))


MARKING_ATTRIBUTES = ["weight", "typeName", "typeCode", "country", "season", "color"]


def marking_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of each good's marking attributes, only versions that change something."""
    records = catalog.accepted_records(read_extract(spark, root, "marking_feed"), catalog.MARKINGS)
    v = versions_per_time(records.withColumnRenamed("updateDate", "fetched_at"), "id", "fetched_at")
    w = Window.partitionBy("id").orderBy("fetched_at")
    unchanged = F.lit(True)
    for c in MARKING_ATTRIBUTES:
        unchanged = unchanged & _same(F.col(c), F.lag(c).over(w))
    first = F.row_number().over(w) == 1
    kept = v.withColumn("__keep", first | ~unchanged).where("__keep")
    out = kept.withColumn("valid_to", F.lead("fetched_at").over(w))
    return out.select("id", F.col("fetched_at").alias("valid_from"), "valid_to", *MARKING_ATTRIBUTES)


def line_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Line versions whose totalPrice or salePrice differ from the previous version's."""
    ex = OrderExtracts.read(spark, root)
    parts = []
    for m in MARKETPLACES:
        v = versions_per_time(getattr(ex, m.lines), "id", "extracted_at")
        w = Window.partitionBy("id").orderBy("extracted_at")
        old_total, old_sale = F.lag("totalPrice").over(w), F.lag("salePrice").over(w)
        has_prev = F.row_number().over(w) > 1
        changed = v.select(
            "id", "extracted_at", "totalPrice", "salePrice",
            old_total.alias("old_total"), old_sale.alias("old_sale"), has_prev.alias("__prev"),
        ).where(
            F.col("__prev")
            & ~(_same(F.col("totalPrice"), F.col("old_total")) & _same(F.col("salePrice"), F.col("old_sale")))
        )
        parts.append(
            changed.select(
                F.lit(m.name).alias("marketplace"), "id", F.col("extracted_at").alias("changed_at"),
                "old_total", F.col("totalPrice").alias("new_total"), "old_sale", F.col("salePrice").alias("new_sale"),
            )
        )
    return parts[0].unionByName(parts[1])
