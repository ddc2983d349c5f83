"""Data-quality audits: quarantines, orphans, reconciliations and key collisions.

These explain where rows are lost or changed on the way from the extracts
to the warehouse, so that lost returns, unmapped statuses and duplicated
extracts can be chased at the source.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.times import instant
from tallyhouse import schemas as S
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.params import LoadParams
from tallyhouse.plans import catalog, current, facts, staging
from tallyhouse.plans.marketplaces import MARKETPLACES, OZON, WB
from tallyhouse.sources.extracts import OrderExtracts, read_extract

EXTRACT_TABLES = ["wb_order", "wb_order_position", "ozon_order", "ozon_order_position", "ozon_order_return"]


def quarantine_order_versions(spark: SparkSession, root: str) -> DataFrame:
    """Raw posting versions missing a required column, over all dates."""
    ex = OrderExtracts.read(spark, root)
    return staging.quarantined_postings(ex.wb_order, WB).unionByName(
        staging.quarantined_postings(ex.ozon_order, OZON)
    )


def unmatched_returns(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    """Staged Ozon returns that yield no return fact, with the reason."""
    ex = OrderExtracts.read(spark, root)
    rets = staging.stage_returns(ex.ozon_order_return, ex.ozon_order, params.since)
    posts = staging.stage_postings(ex.ozon_order, OZON, params.since).select(
        F.col("id").alias("orderId"), F.lit(True).alias("has_posting")
    )
    lines = (
        staging.current_lines(ex.ozon_order_position)
        .where(F.col("goodId").isNotNull())
        .groupBy("orderId", "goodId")
        .agg(F.max(F.col("totalPrice") > 0).alias("priced"))
    )
    j = rets.join(posts, "orderId", "left").join(lines, ["orderId", "goodId"], "left")
    reason = (
        F.when(F.col("has_posting").isNull(), F.lit("no_posting"))
        .when(F.col("priced").isNull(), F.lit("no_line"))
        .when(~F.col("priced"), F.lit("unpriced_line"))
    )
    return (
        j.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("id", "orderId", "goodId", "returnId", "count", "reason")
    )


def orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current line versions whose posting id never appears in the same marketplace's extracts."""
    ex = OrderExtracts.read(spark, root)
    parts = []
    for m in MARKETPLACES:
        top = latest_per_key(getattr(ex, m.lines), ["id"], ["extracted_at"])
        known = getattr(ex, m.orders).select(F.col("id").alias("orderId")).distinct()
        parts.append(
            top.join(known, "orderId", "left_anti").select(
                F.lit(m.name).alias("marketplace"), "id", "orderId", "goodId", "totalPrice", "extracted_at"
            )
        )
    return parts[0].unionByName(parts[1])


def order_total_reconciliation(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    """Header total of each current posting against the sum of its current lines."""
    j = current.lines_with_postings(OrderExtracts.read(spark, root), params.since)
    g = j.groupBy("marketplace", F.col("orderId").alias("id"), F.col("headerTotal").alias("header_total")).agg(
        F.sum(F.col("totalPrice").cast("double")).alias("lines_total"),
        F.count(F.lit(1)).alias("lines"),
    )
    tol = F.lit(0.01) * F.col("lines") + F.lit(0.000001) * F.abs(F.col("lines_total"))
    status = (
        F.when(F.col("header_total") == 0, F.lit("zero_header"))
        .when(F.abs(F.col("header_total").cast("double") - F.col("lines_total")) <= tol, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return g.withColumn("status", status).select(
        "marketplace", "id", "header_total", "lines_total", "lines", "status"
    )


def fact_key_collisions(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    """Fact ids that two or more distinct candidate rows compete for."""
    staged = facts.StagedOrders(OrderExtracts.read(spark, root), params.since)
    # One bit for each marketplace, so that one grouping by row also tells where the row comes from.
    tagged = facts.wb_facts_candidates(staged, params.load_ts).withColumn("markets", F.lit(1)).unionByName(
        facts.ozon_facts_candidates(staged, params.load_ts).withColumn("markets", F.lit(2)))
    rows = tagged.groupBy(*S.FACT_COLUMNS).agg(F.bit_or("markets").alias("markets"))
    per_id = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.bit_count(F.bit_or("markets")).cast("int").alias("marketplaces"),
        F.max(F.struct(*S.FACT_TIE_ORDER)).alias("kept"),
    )
    return per_id.where(F.col("candidates") >= 2).select(
        "id", "candidates", "marketplaces", "kept.orderNumber", "kept.postingNumber", "kept.positionId")


def source_to_fact_reconciliation(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    """How many extracted order lines, units and value reached the fact table, and where the others were lost.

    Every line id counts once, in its current version, under the first fate that applies: its posting is unknown
    ('no_posting'), was ordered before the cursor ('before_cursor') or is not staged ('posting_not_staged'); the line is
    'unpriced', 'cancelled' or has an 'unknown_status'; another row took its key ('displaced'); an earlier
    line gives the same fact ('merged'); or it is 'loaded'. Thus a marketplace's lines add up to its line ids.
    """
    ex = OrderExtracts.read(spark, root)
    staged = facts.StagedOrders(ex, params.since)
    row = F.struct(*S.FACT_TIE_ORDER).alias("row")

    # Facts with the line each comes from. ``turn`` is greatest for the line that comes first: WB before Ozon, then by id.
    lines = {m.name: staging.current_lines(getattr(ex, m.lines)).withColumnRenamed("id", "lineId") for m in MARKETPLACES}
    sources = [(WB, facts.wb_fact_rows, staged.wb_postings()), (OZON, facts.ozon_sale_rows, staged.ozon_postings())]
    wb, ozon = [
        rows_of(postings, lines[m.name], ex.order_types, params.load_ts, carry=["lineId"])
        .select("id", row, F.struct(F.lit(m is WB).alias("wb"), F.bitwise_not("lineId").alias("id")).alias("turn"))
        for m, rows_of, postings in sources]
    sales = wb.unionByName(ozon)
    returns = facts.ozon_return_rows(staged.ozon_postings(), staged.ozon_lines(), staged.ozon_returns(), params.load_ts)
    kept = sales.unionByName(returns.select("id", row), allowMissingColumns=True).groupBy("id").agg(
        F.max(F.struct("row", "turn")).alias("kept"))
    same = F.col("row").eqNullSafe(F.col("kept.row"))
    first = same & F.col("turn").eqNullSafe(F.col("kept.turn"))
    outcomes = sales.join(kept, "id").groupBy("turn").agg(F.max(same.cast("int") + first.cast("int")).alias("outcome")).select(
        F.when(F.col("turn.wb"), WB.name).otherwise(OZON.name).alias("marketplace"), F.bitwise_not("turn.id").alias("lineId"), "outcome")

    parts = []
    for m, _, postings in sources:
        known = getattr(ex, m.orders).groupBy("id").agg(F.max(F.col("fromD") >= instant(params.since)).alias("inside"))
        cancelled = OZON.cancelled() if m is OZON else F.lit(False)
        known = known.join(postings.select("id", cancelled.alias("cancelled")), "id", "left")
        parts.append(lines[m.name].join(known.withColumnRenamed("id", "orderId"), "orderId", "left").select(
            F.lit(m.name).alias("marketplace"), "lineId", "count", "totalPrice", "inside", "cancelled"))
    fate = (
        F.when(F.col("inside").isNull(), "no_posting")
        .when(~F.col("inside"), "before_cursor")
        .when(F.col("cancelled").isNull(), "posting_not_staged")
        .when(~F.coalesce(F.col("totalPrice") > 0, F.lit(False)), "unpriced")
        .when(F.col("cancelled"), "cancelled")
        .when(F.col("outcome").isNull(), "unknown_status")
        .when(F.col("outcome") == 0, "displaced")
        .when(F.col("outcome") == 1, "merged")
        .otherwise("loaded")
    )
    return parts[0].unionByName(parts[1]).join(outcomes, ["marketplace", "lineId"], "left").groupBy(
        "marketplace", fate.alias("fate")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("count").cast("bigint").alias("units"),
        F.sum(F.col("totalPrice").cast("double")).alias("value"),
    )


def extract_duplicate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Repeated and conflicting rows in each raw extract table.

    Rows are brought together by id and sorted once; the first row of each id, version and content is then
    found by its rank. A task so holds one sorted copy of its rows, which can spill, and no table of them.  Rows are repeats only if their
    prices are written alike, so 0.0 and -0.0 are told apart, which grouping by the numbers would not do.
    """
    parts = []
    for name in EXTRACT_TABLES:
        df = read_extract(spark, root, name)
        written = [F.col(f.name).cast("string").alias(f.name) if f.dataType == T.FloatType() else F.col(f.name) for f in df.schema]
        contents = [c for c in df.columns if c not in ("id", "extracted_at")]
        of_id = Window.partitionBy("id").orderBy("extracted_at", *contents)
        of_version = Window.partitionBy("id", "extracted_at").orderBy(*contents)
        ranked = df.select(*written).repartition("id").select(
            F.row_number().over(of_id).alias("in_id"), F.row_number().over(of_version).alias("in_version"),
            F.rank().over(of_version).alias("before"), F.dense_rank().over(of_version).alias("content"))
        first = F.col("in_version") == F.col("before")
        parts.append(
            ranked.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("total_rows"),
                F.count_if(first).alias("distinct_rows"),
                F.count_if(F.col("in_id") == 1).alias("ids"),
                F.count_if(F.col("in_version") == 1).alias("versions"),
                F.count_if(first & (F.col("content") == 2)).alias("conflicting_versions"),
            ).select(
                "table_name", "total_rows", "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("repeat_rows"),
                "ids", "versions", "conflicting_versions",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def goods_without_marking(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    """Sold goods with no row in the marking dimension, with their sales volume."""
    ex = OrderExtracts.read(spark, root)
    lines = current.staged_lines(ex, params.since).where(
        (F.col("totalPrice") > 0) & F.col("goodId").isNotNull()
    )
    posts = current.postings(ex, params.since).select("marketplace", F.col("id").alias("orderId"), "fromD")
    dims = catalog.publish_dimension(
        catalog.stage_records(read_extract(spark, root, "marking_feed"), catalog.MARKINGS),
        params.since, params.load_ts,
    ).select(F.col("id").alias("goodId"))
    unmarked = lines.join(dims, "goodId", "left_anti").join(posts, ["marketplace", "orderId"], "left")
    return unmarked.groupBy("goodId").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("count").cast("bigint").alias("units"),
        F.min("fromD").alias("first_order"),
    )


def superseded_returns(fact_table: DataFrame) -> DataFrame:
    """Return fact rows left behind when a later load re-keyed the same return group."""
    group = ["orderNumber", "postingNumber", "orderDate", "customerId", "positionId", "price", "salePrice", "marketPrice"]
    rets = fact_table.where(F.col("typeId") == facts.RETURN_TYPE_ID)
    newest = rets.groupBy(*group).agg(F.max(F.struct("updateDate", "id", "count")).alias("newest"))
    newest = newest.select(*[F.col(c).alias(f"g_{c}") for c in group], "newest")
    cond = [rets[c].eqNullSafe(newest[f"g_{c}"]) for c in group]
    j = rets.join(newest, cond)
    return j.where(F.col("updateDate") < F.col("newest.updateDate")).select(
        "id", "orderNumber", "postingNumber", "positionId", "count", "updateDate",
        F.col("newest.id").alias("newer_id"),
        F.col("newest.count").alias("newer_count"),
    )


def order_type_lookup_gaps(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    """Status values of current postings that the status lookup cannot map."""
    ex = OrderExtracts.read(spark, root)
    types = ex.order_types
    wb = staging.stage_postings(ex.wb_order, WB, params.since)
    wb_gaps = wb.join(
        types.select(F.col("name").alias("wbStatus"), F.col("status").alias("wbOrderCustomerStatus")),
        ["wbStatus", "wbOrderCustomerStatus"],
        "left_anti",
    ).select(F.lit("WB").alias("marketplace"), F.col("wbStatus").alias("status_name"),
             F.col("wbOrderCustomerStatus").alias("status_detail"))
    oz = staging.stage_postings(ex.ozon_order, OZON, params.since)
    oz_gaps = oz.join(
        types.where(F.col("src") == "OZON").select(F.col("name").alias("ozonStatus")), "ozonStatus", "left_anti"
    ).select(F.lit("OZON").alias("marketplace"), F.col("ozonStatus").alias("status_name"),
             F.lit(None).cast("string").alias("status_detail"))
    return wb_gaps.unionByName(oz_gaps).groupBy("marketplace", "status_name", "status_detail").agg(
        F.count(F.lit(1)).alias("postings")
    )


def late_order_versions(spark: SparkSession, root: str, first: datetime = datetime(2020, 1, 1)) -> DataFrame:
    """Postings with versions landed after the monthly run for their order month.

    The run for month M sees versions extracted before the first instant of
    the next month plus one day (the cut).  The order month is taken from
    the posting's current version.
    """
    ex = OrderExtracts.read(spark, root)
    parts = []
    for m in MARKETPLACES:
        raw = getattr(ex, m.orders).where(F.col("fromD") >= instant(first)).distinct()
        top = latest_per_key(raw, ["id"], ["extracted_at"]).select(
            "id", F.col("fromD").alias("top_fromD")
        )
        cut = F.trunc(F.to_date("top_fromD"), "month")
        top = top.withColumn(
            "cut", F.to_timestamp_ntz(F.date_add(F.add_months(cut, 1), 1).cast("string"))
        ).select("id", "cut")
        j = raw.select("id", "extracted_at").join(top, "id")
        late = F.col("extracted_at") >= F.col("cut")
        g = j.groupBy("id", "cut").agg(
            F.sum(late.cast("long")).alias("missed_versions"),
            F.max("extracted_at").alias("last_extracted_at"),
            F.max(F.when(~late, F.col("extracted_at"))).alias("loaded_extracted_at"),
        )
        parts.append(
            g.where(F.col("missed_versions") > 0).select(
                F.lit(m.name).alias("marketplace"), "id", "cut", "missed_versions",
                "last_extracted_at", "loaded_extracted_at",
            )
        )
    return parts[0].unionByName(parts[1])
