"""The order-line fact table.

One fact per (orderNumber, postingNumber, goodId) of a priced line, keyed by
``fact_key`` of those three values; an Ozon return group adds a fourth key
part, the greatest return number.  Rows sharing an id are reduced by the
tie rule: the greatest in ``FACT_TIE_ORDER``, NULL lowest.  Identical rows
collapse in the same reduction, so no separate ``distinct`` is needed.

Inputs are staged DataFrames (see ``plans.staging``).  Lines and returns are
joined to the *current postings* (no cursor semi-join of their own): a
posting that passes the cursor always has an extract row inside it, so the
line-level cursor test is implied and would only cost an extra join.

The status lookup is a small table joined on equality; Spark's planner
broadcasts it when its measured size is under the broadcast threshold and
falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import instant
from tallyhouse import schemas as S
from tallyhouse.functions.keys import fact_key
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.plans import staging
from tallyhouse.plans.marketplaces import OZON, WB
from tallyhouse.sources.extracts import OrderExtracts

RETURN_TYPE_ID = 16
UNKNOWN_OZON_TYPE_ID = 0


def _fact_columns(load_ts: datetime, key) -> list:
    return [
        key.alias("id"),
        F.col("orderNumber"),
        F.col("postingNumber"),
        F.col("fromD").alias("orderDate"),
        F.col("toD").alias("endDate"),
        F.col("typeId").cast("bigint").alias("typeId"),
        F.col("customerId"),
        F.col("goodId").alias("positionId"),
        F.col("price").cast("float").alias("price"),
        F.col("salePrice").cast("float").alias("salePrice"),
        F.col("marketPrice").cast("float").alias("marketPrice"),
        F.col("count").cast("int").alias("count"),
        instant(load_ts).alias("updateDate"),
    ]


def reduce_facts(rows: DataFrame) -> DataFrame:
    """One row per fact id by the tie rule."""
    return latest_per_key(rows, ["id"], S.FACT_TIE_ORDER).select(*S.FACT_COLUMNS)


def reduce_fact_versions(rows: DataFrame) -> DataFrame:
    """One row per id across loads: greatest updateDate, then the tie rule."""
    return latest_per_key(rows, ["id"], ["updateDate", *S.FACT_TIE_ORDER]).select(*S.FACT_COLUMNS)


def _priced(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("totalPrice") > 0)


def _line_columns(carry: Sequence[str]) -> list:
    """What a sale fact takes from its line, and ``carry``."""
    return ["orderId", "goodId", F.col("totalPrice").alias("price"), "salePrice", "marketPrice", "count",
            *[c for c in carry if c != "orderId"]]


def wb_fact_rows(postings: DataFrame, lines: DataFrame, order_types: DataFrame, load_ts: datetime,
                 carry: Sequence[str] = ()) -> DataFrame:
    """WB fact candidates before the per-id reduction, with the columns in ``carry`` of their lines.

    Priced lines of current postings whose status pair matches a lookup row
    exactly (name = wbStatus and status = wbOrderCustomerStatus, any src);
    an unknown pair gives no row.  Cancelled postings are included.
    """
    o = postings.select("id", "orderNumber", "postingNumber", "fromD", "toD", "customerId", "wbStatus", "wbOrderCustomerStatus")
    l = _priced(lines).select(*_line_columns(carry))
    t = order_types.select(
        F.col("id").alias("typeId"), F.col("name").alias("wbStatus"), F.col("status").alias("wbOrderCustomerStatus")
    )
    joined = l.join(o, l.orderId == o.id).drop("id").join(t, ["wbStatus", "wbOrderCustomerStatus"])
    return joined.select(*_fact_columns(load_ts, fact_key("orderNumber", "postingNumber", "goodId")), *carry)


def ozon_sale_rows(postings: DataFrame, lines: DataFrame, order_types: DataFrame, load_ts: datetime,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Ozon sale candidates before the per-id reduction, with the columns in ``carry`` of their lines.

    Priced lines of current postings that are not exactly 'cancelled' (a NULL
    status is left out too).  typeId comes from lookup rows with src exactly
    'OZON' and name = ozonStatus, else 0; several matches give several rows.
    """
    o = postings.where(OZON.selling()).select(
        "id", "orderNumber", "postingNumber", "fromD", "toD", "customerId", "ozonStatus"
    )
    l = _priced(lines).select(*_line_columns(carry))
    t = order_types.where(F.col("src") == F.lit("OZON")).select(
        F.col("id").alias("typeId"), F.col("name").alias("ozonStatus")
    )
    joined = l.join(o, l.orderId == o.id).drop("id").join(t, "ozonStatus", "left")
    joined = joined.withColumn("typeId", F.coalesce(F.col("typeId"), F.lit(UNKNOWN_OZON_TYPE_ID).cast("bigint")))
    return joined.select(*_fact_columns(load_ts, fact_key("orderNumber", "postingNumber", "goodId")), *carry)


def ozon_return_rows(postings: DataFrame, lines: DataFrame, returns: DataFrame, load_ts: datetime) -> DataFrame:
    """Ozon return facts: one row per group of matched return records.

    Returns join their posting (any status) and its priced lines of the same
    good; unmatched returns give nothing and duplicate lines multiply rows.
    Per group of (posting, good, line prices, return value): count = joined
    rows with a return count (rows, not units), and the key takes the
    greatest return number in binary string order ('9' beats '10').
    """
    o = postings.select("id", "orderNumber", "postingNumber", "fromD", "toD", "customerId")
    l = _priced(lines).select(
        F.col("orderId").alias("l_orderId"),
        F.col("goodId").alias("l_goodId"),
        F.col("totalPrice").alias("price"),
        "salePrice",
    )
    r = returns.select("orderId", "goodId", "marketPrice", F.col("count").alias("r_count"), "returnId")
    joined = r.join(o, r.orderId == o.id).join(
        l, (F.col("l_orderId") == F.col("orderId")) & (F.col("l_goodId") == F.col("goodId"))
    )
    groups = joined.groupBy(
        "orderNumber", "postingNumber", "fromD", "toD", "customerId", "goodId", "price", "salePrice", "marketPrice"
    ).agg(
        F.count("r_count").alias("count"),
        F.max("returnId").alias("returnId"),
    )
    groups = groups.withColumn("typeId", F.lit(RETURN_TYPE_ID).cast("bigint"))
    return groups.select(*_fact_columns(load_ts, fact_key("orderNumber", "postingNumber", "goodId", "returnId")))


class StagedOrders:
    """Staged postings, lines and returns of both marketplaces for one cursor.

    Built lazily from raw extracts; the staging jobs write the same frames.
    """

    def __init__(self, extracts: OrderExtracts, since: datetime) -> None:
        self.extracts = extracts
        self.since = since

    def wb_postings(self) -> DataFrame:
        return staging.stage_postings(self.extracts.wb_order, WB, self.since)

    def ozon_postings(self) -> DataFrame:
        return staging.stage_postings(self.extracts.ozon_order, OZON, self.since)

    def wb_lines(self) -> DataFrame:
        """Current WB lines; joined to current postings they equal the staged lines."""
        return staging.current_lines(self.extracts.wb_order_position)

    def ozon_lines(self) -> DataFrame:
        return staging.current_lines(self.extracts.ozon_order_position)

    def ozon_returns(self) -> DataFrame:
        return staging.current_returns(self.extracts.ozon_order_return)


def wb_facts_candidates(staged: StagedOrders, load_ts: datetime) -> DataFrame:
    return wb_fact_rows(staged.wb_postings(), staged.wb_lines(), staged.extracts.order_types, load_ts)


def ozon_facts_candidates(staged: StagedOrders, load_ts: datetime) -> DataFrame:
    postings = staged.ozon_postings()
    lines = staged.ozon_lines()
    sales = ozon_sale_rows(postings, lines, staged.extracts.order_types, load_ts)
    rets = ozon_return_rows(postings, lines, staged.ozon_returns(), load_ts)
    return sales.unionByName(rets)


def numbers_are_unique(*postings: DataFrame) -> bool:
    """Whether no two rows of the given posting tables share their order and posting number."""
    pairs = [p.select(F.xxhash64("orderNumber", "postingNumber").alias("numbers")) for p in postings]
    return reduce(DataFrame.unionByName, pairs).groupBy("numbers").count().where("count > 1").isEmpty()


def staged_facts(read: Callable[[str], DataFrame], order_types: DataFrame, load_ts: datetime) -> DataFrame:
    """The facts of staged rows, one per id; ``read`` returns the staging table of a name.

    A fact's key starts with the numbers of its posting. Where these belong to one posting only, all sale rows of a
    key come from that posting and are reduced where its lines were joined, so whole facts are not shuffled by id. No
    return has the key of a sale, as it has one part more.
    """
    wb, wb_lines, ozon, ozon_lines, returns = [read(f"stg.{name}") for name in (
        "wb_order", "wb_order_position", "ozon_order", "ozon_order_position", "ozon_order_return")]
    carry = ["orderId"] if numbers_are_unique(wb, ozon) else []
    sales = [wb_fact_rows(wb, wb_lines, order_types, load_ts, carry), ozon_sale_rows(ozon, ozon_lines, order_types, load_ts, carry)]
    # Only postings with a return are moved to their returns, as are their lines.
    owners = returns.select(F.col("orderId").alias("owner"))
    returned = ozon_return_rows(ozon.join(owners, F.col("id") == F.col("owner"), "left_semi"),
                                ozon_lines.join(owners, F.col("orderId") == F.col("owner"), "left_semi"), returns, load_ts)
    if not carry:
        return reduce_facts(sales[0].unionByName(sales[1]).unionByName(returned))
    sold = [latest_per_key(rows, ["orderId", "id"], S.FACT_TIE_ORDER).select(*S.FACT_COLUMNS) for rows in sales]
    return sold[0].unionByName(sold[1]).unionByName(reduce_facts(returned))


def order_facts(extracts: OrderExtracts, since: datetime, load_ts: datetime) -> DataFrame:
    """The fact table of one load over both marketplaces, one row per id.

    WB and Ozon candidates are unioned and reduced once; when both
    marketplaces produce the same id the greater row wins.
    """
    staged = StagedOrders(extracts, since)
    return reduce_facts(wb_facts_candidates(staged, load_ts).unionByName(ozon_facts_candidates(staged, load_ts)))
