"""Sales, customer and stock reports over current postings and sold lines.

Sums of money are taken in double precision.  Where a report joins lines to
a per-good table (markings, stock), lines are first aggregated per good, so
a good on a large share of all lines is collapsed before the join's shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import instant, month_start
from tallyhouse.operators.asof import asof_join, version_intervals
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.operators.ranking import global_rank, running_total
from tallyhouse.params import LoadParams
from tallyhouse.plans import catalog, current, facts, staging
from tallyhouse.plans.marketplaces import OZON
from tallyhouse.sources.extracts import OrderExtracts, read_extract

DEFAULT = LoadParams()


def _dbl(c: str) -> F.Column:
    return F.col(c).cast("double")


def _ex(spark: SparkSession, root: str) -> OrderExtracts:
    return OrderExtracts.read(spark, root)


def _marking_dim(spark: SparkSession, root: str, params: LoadParams) -> DataFrame:
    staged = catalog.stage_records(read_extract(spark, root, "marking_feed"), catalog.MARKINGS)
    return catalog.publish_dimension(staged, params.since, params.load_ts)


def monthly_sales_by_marketplace(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    sold = current.sold_lines(_ex(spark, root), params.since)
    return sold.groupBy("marketplace", month_start(F.col("fromD")).alias("month")).agg(
        F.count_distinct("orderId").alias("postings"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("count").cast("bigint").alias("units"),
        F.sum(_dbl("totalPrice")).alias("gross"),
        F.sum(_dbl("salePrice")).alias("paid"),
    )


def top_goods_by_revenue(spark: SparkSession, root: str, params: LoadParams = DEFAULT, k: int = 100) -> DataFrame:
    """Top ``k`` goods per marketplace by gross.

    ``row_number() <= k`` lets Spark keep only the top ``k`` rows per
    marketplace in each task before the shuffle (a partial window-group
    limit), so the final window sees at most ``k`` rows per task.
    """
    sold = current.sold_lines(_ex(spark, root), params.since).where(F.col("goodId").isNotNull())
    per_good = sold.groupBy("marketplace", "goodId").agg(
        F.sum(_dbl("totalPrice")).alias("gross"),
        F.sum("count").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )
    w = Window.partitionBy("marketplace").orderBy(F.col("gross").desc(), F.col("goodId").asc())
    ranked = per_good.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("marketplace", F.col("rank").cast("int"), "goodId", "gross", "units", "lines")


def return_rate_by_good(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    ex = _ex(spark, root)
    sold = current.sold_lines(ex, params.since).where(
        (F.col("marketplace") == OZON.name) & F.col("goodId").isNotNull()
    )
    sold_units = sold.groupBy("goodId").agg(F.sum("count").cast("bigint").alias("sold_units"))
    posts = staging.stage_postings(ex.ozon_order, OZON, params.since).select(F.col("id").alias("orderId"))
    rets = staging.stage_returns(ex.ozon_order_return, ex.ozon_order, params.since).join(posts, "orderId", "left_semi")
    returned = rets.groupBy("goodId").agg(F.sum(F.coalesce(F.col("count"), F.lit(0))).cast("bigint").alias("returned_units"))
    j = sold_units.where(F.col("sold_units") > 0).join(returned, "goodId", "left")
    j = j.withColumn("returned_units", F.coalesce(F.col("returned_units"), F.lit(0).cast("bigint")))
    return j.select("goodId", "sold_units", "returned_units",
                    (F.col("returned_units") / F.col("sold_units")).cast("double").alias("return_rate"))


def cancellation_rate_by_month(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    p = current.postings(_ex(spark, root), params.since)
    g = p.groupBy("marketplace", month_start(F.col("fromD")).alias("month")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum(F.col("cancelled").cast("long")).alias("cancelled"),
        F.sum(F.col("status_name").isNull().cast("long")).alias("unknown"),
    )
    return g.withColumn("rate", (F.col("cancelled") / F.col("postings")).cast("double"))


def delivery_time_by_month(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    """Mean, median and longest delivery time per marketplace and order month.

    Postings are counted per duration first, so a month's window sees each number of seconds once, however many postings share it.
    """
    p = current.postings(_ex(spark, root), params.since).where(
        F.col("selling") & F.col("toD").isNotNull() & (F.col("toD") >= F.col("fromD"))
    )
    seconds = F.unix_timestamp("toD") - F.unix_timestamp("fromD")
    counted = p.groupBy("marketplace", month_start(F.col("fromD")).alias("month"), seconds.alias("seconds")).agg(F.count(F.lit(1)).alias("n"))
    month = Window.partitionBy("marketplace", "month")
    placed = counted.withColumns({"upto": F.sum("n").over(month.orderBy("seconds")), "all": F.sum("n").over(month)})
    return placed.groupBy("marketplace", "month").agg(
        F.sum("n").alias("postings"),
        (F.sum(F.col("seconds") * F.col("n")) / F.sum("n") / 3600).alias("avg_hours"),
        (F.min(F.when(2 * F.col("upto") >= F.col("all"), F.col("seconds"))) / 3600).alias("median_hours"),
        (F.max("seconds") / 3600).alias("max_hours"),
    )


def customer_order_summary(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    ex = _ex(spark, root)
    p = current.postings(ex, params.since).where(F.col("customerId") != -1)
    summary = p.groupBy("marketplace", "customerId").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum(F.col("cancelled").cast("long")).alias("cancelled_postings"),
        F.min("fromD").alias("first_order"),
        F.max("fromD").alias("last_order"),
    )
    gross = (
        current.sold_lines(ex, params.since)
        .where(F.col("customerId") != -1)
        .groupBy("marketplace", "customerId")
        .agg(F.sum(_dbl("totalPrice")).alias("gross"))
    )
    return summary.join(gross, ["marketplace", "customerId"], "left").withColumn(
        "gross", F.coalesce(F.col("gross"), F.lit(0.0))
    )


def customer_cohort_retention(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    p = current.postings(_ex(spark, root), params.since).where(F.col("customerId") != -1)
    active = p.select("marketplace", "customerId", month_start(F.col("fromD")).alias("month")).distinct()
    cohorts = active.groupBy("marketplace", "customerId").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("marketplace", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = active.join(cohorts, ["marketplace", "customerId"])
    j = j.withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
    g = j.groupBy("marketplace", "cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    return g.join(F.broadcast(sizes), ["marketplace", "cohort_month"]).select(
        "marketplace", "cohort_month", "months_since", "customers", "cohort_size",
        (F.col("customers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def currency_breakdown(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    sold = current.sold_lines(_ex(spark, root), params.since)
    g = sold.groupBy("marketplace", "currencyCode").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(_dbl("totalPrice")).alias("gross")
    )
    total = F.sum("lines").over(Window.partitionBy("marketplace"))
    return g.withColumn("share", (F.col("lines") / total).cast("double"))


def posting_split_stats(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    p = current.postings(_ex(spark, root), params.since)
    per_order = p.groupBy("marketplace", "orderNumber").agg(F.count(F.lit(1)).alias("postings_per_order"))
    return per_order.groupBy("marketplace", "postings_per_order").agg(F.count(F.lit(1)).alias("orders"))


def order_hour_heatmap(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    ex = _ex(spark, root)
    wd = (F.weekday("fromD") + 1).cast("int").alias("weekday")
    hr = F.hour("fromD").cast("int").alias("hour")
    posts = current.postings(ex, params.since).groupBy("marketplace", wd, hr).agg(
        F.count(F.lit(1)).alias("postings")
    )
    lines = current.sold_lines(ex, params.since).groupBy("marketplace", wd, hr).agg(
        F.count(F.lit(1)).alias("sold_lines")
    )
    return posts.join(lines, ["marketplace", "weekday", "hour"], "left").withColumn(
        "sold_lines", F.coalesce(F.col("sold_lines"), F.lit(0).cast("bigint"))
    )


def daily_revenue_running_total(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    sold = current.sold_lines(_ex(spark, root), params.since)
    daily = sold.groupBy("marketplace", F.to_date("fromD").alias("day")).agg(F.sum(_dbl("totalPrice")).alias("gross"))
    w = Window.partitionBy("marketplace", F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("ytd_gross", F.sum("gross").over(w))


def weekly_active_customers(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    """Distinct customers and postings over the trailing seven days.

    A day with a posting makes its customer active for seven days, or until the customer's next such day, which takes over. So
    each customer-day adds one at its start and takes one off at its end, and the running total of these is
    the number of active customers.
    """
    p = current.postings(_ex(spark, root), params.since)
    days = p.groupBy("marketplace", "customerId", F.to_date("fromD").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    own = days.groupBy("marketplace", "customerId").agg(F.sort_array(F.collect_list(F.struct("day", "n"))).alias("days"))
    known = (F.col("customerId") != -1).cast("int")

    def change(day: F.Column, active: F.Column, postings: F.Column) -> F.Column:
        return F.struct(day.alias("day"), active.alias("active"), postings.alias("n"))

    # The last day has no next one; least() passes over the null.
    changes = F.flatten(F.zip_with("days", F.slice("days", F.lit(2), F.size("days")), lambda d, later: F.array(
        change(d["day"], known, d["n"]), change(F.least(F.date_add(d["day"], 7), later["day"]), -known, F.lit(0).cast("bigint")))))
    by_day = own.select("marketplace", F.explode(changes).alias("c")).groupBy("marketplace", F.col("c.day").alias("day")).agg(
        F.sum("c.active").alias("active"), F.sum("c.n").alias("n"))
    w = Window.partitionBy("marketplace").orderBy(F.unix_date("day"))
    return by_day.select(
        "marketplace", "day", F.sum("active").over(w).alias("active_7d"), F.sum("n").over(w.rangeBetween(-6, 0)).alias("postings_7d"), "n",
    ).where("n > 0").drop("n")


def _score(rank: str) -> F.Column:
    """1 + floor(5 * (r - 1) / n): quintile of a 1-based rank among n customers."""
    return (F.floor(F.lit(5) * (F.col(rank) - 1) / F.col("__n")) + 1).cast("int")


def customer_rfm_scores(spark: SparkSession, root: str, params: LoadParams = DEFAULT,
                        as_of: datetime = datetime(2025, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per marketplace.

    Scores come from exact ranks within each marketplace computed with a
    distributed sort (``global_rank``), not a single-task window.
    """
    sold = current.sold_lines(_ex(spark, root), params.since).where(F.col("customerId") != -1)
    c = sold.groupBy("marketplace", "customerId").agg(
        F.max("fromD").alias("latest"),
        F.count_distinct("orderId").alias("frequency"),
        F.sum(_dbl("totalPrice")).alias("monetary"),
    )
    c = c.withColumn("recency_days", F.datediff(F.lit(as_of.date()), F.to_date("latest")).cast("int")).drop("latest")
    n = c.groupBy("marketplace").agg(F.count(F.lit(1)).alias("__n"))
    c = global_rank(c, ["marketplace"], [F.col("recency_days").desc(), F.col("customerId").asc()], "__r")
    c = global_rank(c, ["marketplace"], [F.col("frequency").asc(), F.col("customerId").asc()], "__f")
    c = global_rank(c, ["marketplace"], [F.col("monetary").asc(), F.col("customerId").asc()], "__m")
    c = c.join(F.broadcast(n), "marketplace")
    return c.select(
        "marketplace", "customerId", "recency_days", "frequency", "monetary",
        _score("__r").alias("r_score"), _score("__f").alias("f_score"), _score("__m").alias("m_score"),
    )


def discount_depth_by_type(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    sold = current.sold_lines(_ex(spark, root), params.since).where(F.col("goodId").isNotNull())
    per_good = sold.groupBy("marketplace", "goodId").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(_dbl("marketPrice")).alias("market_total"),
        F.sum(_dbl("salePrice")).alias("paid_total"),
    )
    dims = _marking_dim(spark, root, params).select(F.col("id").alias("goodId"), "typeName")
    g = per_good.join(dims, "goodId").groupBy("marketplace", "typeName").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("market_total").alias("market_total"),
        F.sum("paid_total").alias("paid_total"),
    )
    discount = F.when(F.col("market_total") != 0, 1 - F.col("paid_total") / F.col("market_total"))
    return g.withColumn("discount", discount)


def revenue_by_product_type_month(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    sold = current.sold_lines(_ex(spark, root), params.since)
    per_good = sold.groupBy(month_start(F.col("fromD")).alias("month"), "goodId").agg(
        F.sum(_dbl("totalPrice")).alias("gross"), F.sum("count").cast("bigint").alias("units")
    )
    dims = _marking_dim(spark, root, params).select(F.col("id").alias("goodId"), "typeName")
    j = per_good.join(dims, "goodId", "left")
    return j.groupBy("month", "typeName").agg(
        F.sum("gross").alias("gross"),
        F.sum("units").cast("bigint").alias("units"),
        F.count("goodId").alias("goods"),
    )


def stock_cover_by_good(spark: SparkSession, root: str, params: LoadParams = DEFAULT,
                        window_start: datetime = datetime(2024, 10, 3), window_end: datetime = datetime(2025, 1, 1),
                        days: int = 90) -> DataFrame:
    ex = _ex(spark, root)
    stock = catalog.publish_dimension(
        catalog.stage_records(read_extract(spark, root, "position_feed"), catalog.POSITIONS), params.since, params.load_ts
    ).where(F.col("goodId").isNotNull())
    s = stock.groupBy("goodId").agg(
        F.count(F.lit(1)).alias("positions"),
        F.sum("count").cast("bigint").alias("stock_units"),
        F.sum(_dbl("totalPrice")).alias("stock_value"),
    )
    sales = (
        current.sold_lines(ex, params.since)
        .where((F.col("fromD") >= instant(window_start)) & (F.col("fromD") < instant(window_end)))
        .groupBy("goodId")
        .agg(F.sum("count").cast("bigint").alias("sold_units_90d"))
    )
    j = s.join(sales, "goodId", "left").withColumn(
        "sold_units_90d", F.coalesce(F.col("sold_units_90d"), F.lit(0).cast("bigint"))
    )
    cover = F.when(F.col("sold_units_90d") != 0, F.col("stock_units") * days / F.col("sold_units_90d"))
    return j.withColumn("days_cover", cover.cast("double"))


def position_stock_month_end(spark: SparkSession, root: str,
                             first_end: datetime = datetime(2020, 2, 1), last_end: datetime = datetime(2025, 1, 1)) -> DataFrame:
    """Each stock position's state at each month end, from the versioned feed.

    Versions are reduced to one per (id, lastDate); each is valid for the
    month ends after its lastDate up to the next version's lastDate, and is
    spread to exactly those month ends, so the output size bounds the work.
    """
    versions = catalog.accepted_records(read_extract(spark, root, "position_feed"), catalog.POSITIONS)
    v = latest_per_key(versions.withColumnRenamed("updateDate", "fetched_at"),
                       ["id", "lastDate"], ["fetched_at"])
    v = version_intervals(v, "id", "lastDate")
    first_after = F.add_months(F.trunc(F.to_date("lastDate"), "month"), 1)
    last_upto = F.coalesce(F.trunc(F.to_date("__valid_to"), "month"), F.lit(last_end.date()))
    lo = F.greatest(first_after, F.lit(first_end.date()))
    hi = F.least(last_upto, F.lit(last_end.date()))
    spread = v.where(lo <= hi).select(
        "id", "goodId", "count", "totalPrice", "lastDate",
        F.explode(F.sequence(lo, hi, F.expr("interval 1 month"))).alias("e"),
    )
    return spread.select(
        "id", F.col("e").cast("timestamp_ntz").alias("month_end"), "goodId", "count", "totalPrice", "lastDate"
    )


def good_stockouts(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    """When each good was out of stock in all its positions, and how many units were ordered meanwhile.

    A good's stock is the sum over the positions that hold it at a time, so each version of a position adds its
    count to one good and takes the previous one from another. A stockout lasts while the stock is 0 or less; it can
    start with the good's first position, and is open (``out_to`` is NULL) if stock never came back.
    Stock changes are added up per good and time first, then per month, so that no task has to sort all changes of a
    good; only the few times at which a good runs out or comes back are put in order over all months.
    """
    records = catalog.accepted_records(read_extract(spark, root, "position_feed"), catalog.POSITIONS)
    states = latest_per_key(records, ["id", "lastDate"], ["updateDate", "goodId", "count", "totalPrice"])
    before = Window.partitionBy("id").orderBy("lastDate")
    states = states.select(F.col("lastDate").alias("at"), "goodId", F.col("count").cast("bigint").alias("change"),
                           F.lag("goodId").over(before).alias("lastGood"), (-F.lag("count").over(before).cast("bigint")).alias("lastChange"))
    moves = states.select("at", F.inline(F.array(
        F.struct("goodId", "change"), F.struct(F.col("lastGood").alias("goodId"), F.col("lastChange").alias("change")))))
    moves = moves.where(F.col("goodId").isNotNull())
    changes = moves.groupBy("goodId", "at").agg(F.sum("change").alias("change")).withColumn("month", month_start(F.col("at")))

    months = changes.groupBy("goodId", "month").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy("goodId").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select("goodId", "month", F.sum("change").over(earlier).alias("carried"))
    within = Window.partitionBy("goodId", "month").orderBy("at")
    stock = changes.join(months, ["goodId", "month"]).withColumn(
        "stock", F.coalesce("carried", F.lit(0)) + F.sum("change").over(within))
    was = F.coalesce(F.lag("stock").over(within), F.col("carried"))  # NULL before the good's first position
    turns = stock.select("goodId", "at", (F.col("stock") <= 0).alias("out"), (was <= 0).alias("was_out")).where(
        ~F.col("out").eqNullSafe(F.col("was_out")))
    outs = version_intervals(turns, "goodId", "at").where("out").select("goodId", F.col("at").alias("out_from"), "__valid_to")

    sold = current.sold_lines(_ex(spark, root), params.since).where(F.col("goodId").isNotNull())
    sold = sold.groupBy("goodId", "fromD").agg(F.sum("count").cast("bigint").alias("units"))
    missed = asof_join(sold, "goodId", "fromD", outs, "goodId", "out_from", ["out_from"]).groupBy("goodId", "out_from").agg(
        F.sum("units").alias("ordered_units"))
    return outs.join(missed, ["goodId", "out_from"], "left").select(
        "goodId", "out_from", F.col("__valid_to").alias("out_to"), F.coalesce("ordered_units", F.lit(0)).cast("bigint").alias("ordered_units"))


def return_accrual_by_month(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    """How the Ozon returns of each order month build up over the following months.

    A return counts in the month in which an extract first held it, however often it came again; a return that
    seems to precede its order counts in the order's month.
    """
    ex = _ex(spark, root)
    postings = staging.stage_postings(ex.ozon_order, OZON, params.since).select(
        F.col("id").alias("orderId"), month_start(F.col("fromD")).alias("order_month"))
    seen = ex.ozon_order_return.groupBy("id").agg(F.min("extracted_at").alias("seen"))
    returns = staging.current_returns(ex.ozon_order_return).join(seen, "id").join(postings, "orderId")
    after = F.months_between(month_start(F.col("seen")), "order_month").cast("int")
    monthly = returns.groupBy("order_month", F.greatest(after, F.lit(0)).alias("months_after")).agg(
        F.count(F.lit(1)).alias("returns"), F.sum(_dbl("marketPrice")).alias("value"))
    to_date = Window.partitionBy("order_month").orderBy("months_after")
    totals = postings.groupBy("order_month").agg(F.count(F.lit(1)).alias("postings"))
    return monthly.join(totals, "order_month").select(
        "order_month", "months_after", "returns", "value",
        F.sum("returns").over(to_date).alias("returns_to_date"),
        F.sum("value").over(to_date).alias("value_to_date"),
        "postings",
        (F.sum("returns").over(to_date) / F.col("postings")).alias("rate_to_date"),
    )


def marking_at_order_time(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    """Each sold line with the product marking valid when its posting was ordered."""
    ex = _ex(spark, root)
    sold = current.sold_lines(ex, params.since).select(
        "marketplace", F.col("id"), "goodId", F.col("fromD").alias("orderDate")
    )
    records = catalog.accepted_records(read_extract(spark, root, "marking_feed"), catalog.MARKINGS)
    v = latest_per_key(records.withColumnRenamed("updateDate", "fetched_at"), ["id", "lastDate"], ["fetched_at"])
    v = version_intervals(v, "id", "lastDate").withColumn("marking_date", F.col("lastDate"))
    out = asof_join(sold, "goodId", "orderDate", v, "id", "lastDate",
                    ["typeName", "color", "season", "marking_date"])
    return out.select("marketplace", "id", "goodId", "orderDate", "typeName", "color", "season", "marking_date")


def net_sales_by_month(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    f = facts.order_facts(_ex(spark, root), params.since, params.load_ts)
    is_ret = F.coalesce(F.col("typeId") == facts.RETURN_TYPE_ID, F.lit(False))
    price = _dbl("price")
    g = f.groupBy(month_start(F.col("orderDate")).alias("month")).agg(
        F.sum((~is_ret).cast("long")).alias("sale_rows"),
        F.sum(is_ret.cast("long")).alias("return_rows"),
        F.coalesce(F.sum(F.when(~is_ret, price)), F.lit(0.0)).alias("sale_value"),
        F.coalesce(F.sum(F.when(is_ret, price)), F.lit(0.0)).alias("return_value"),
        F.coalesce(F.sum(F.when(is_ret, F.col("count"))), F.lit(0)).cast("bigint").alias("returned_count"),
    )
    return g.withColumn("net_value", F.col("sale_value") - F.col("return_value"))


def good_stock_classes(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    """Each sold good's class by its place in the revenue order (ABC) and by how steady its monthly units are (XYZ).

    Months without a sale count as 0 from the cursor to the last month with a sold line. The revenue order goes over all goods, so
    its running total is spread over many tasks.
    """
    sold = current.sold_lines(_ex(spark, root), params.since).where(F.col("goodId").isNotNull())
    monthly = sold.groupBy("goodId", month_start(F.col("fromD")).alias("month")).agg(
        F.sum(_dbl("totalPrice")).alias("gross"), F.sum("count").cast("bigint").alias("units"))
    goods = monthly.groupBy("goodId").agg(
        F.sum("gross").alias("gross"), F.sum("units").alias("units"), F.sum(F.col("units") * F.col("units")).alias("squares"),
        F.max("month").alias("last"))
    ranked = running_total(goods, [F.col("gross").desc(), F.col("goodId").asc()], "gross", "before")
    totals = ranked.agg(F.sum("gross").alias("total"), F.max("last").alias("last")).first()
    last = totals["last"] or params.since
    months = (last.year - params.since.year) * 12 + last.month - params.since.month + 1
    mean = F.col("units") / F.lit(float(months))
    # Whole numbers until the root, so that equal months give a spread of exactly 0.
    spread = F.sqrt((F.col("squares") * months - F.col("units") * F.col("units")).cast("double")) / months
    share, cv = F.col("share_before"), F.col("cv")
    return ranked.select(
        "goodId", "gross", (F.col("before") / F.lit(totals["total"] or 1.0)).alias("share_before"), mean.alias("avg_units"),
        F.when(F.col("units") > 0, spread / mean).alias("cv"),
    ).select("goodId", "gross", "share_before", F.when(share < 0.8, "A").when(share < 0.95, "B").otherwise("C").alias("abc"),
             "avg_units", "cv", F.when(cv <= 0.5, "X").when(cv <= 1, "Y").otherwise("Z").alias("xyz"))
