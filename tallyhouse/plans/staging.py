"""Staging of marketplace extracts: one current row per source id.

A source row lands once per extract that read it, so the same id repeats
with older and newer values, exact repeats and occasional conflicting copies.
Staging keeps, per id, the version greatest in (``extracted_at``, then the
other raw columns in schema order), NULL lowest, so the result does not
depend on how the extracts were split or ordered.  Ranking uses the raw
values; the cleaning rules (customer -1, sale-price fallback) are applied to
the chosen version only.

The cursor ``since`` tests the posting's order time: a posting is
kept when its current version was ordered at or after it; lines and returns
are kept when some extract row of their posting was ordered at or after it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import instant
from tallyhouse import schemas as S
from tallyhouse.operators.latest import latest_per_key
from tallyhouse.plans.marketplaces import Marketplace
from tallyhouse.sources.store import ROW, VERSION, row_hash


def _rank_of(raw_columns: list[str]) -> Column:
    """Raw ranking tuple: extracted_at, then the other raw columns in schema order.

    Fields are named as in the staging table (extracted_at is stored as
    updateDate), which is how the stored table declares its ranking column.
    """
    others = [c for c in raw_columns if c not in ("id", "extracted_at")]
    return F.struct(F.col("extracted_at").alias("updateDate"), *[F.col(c) for c in others])


def _top_versions(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Per id, the version greatest in extracted_at then the other columns; one for each value of the columns in ``within``."""
    return latest_per_key(raw, ["id", *within], ["extracted_at"])


# ---- postings


def posting_is_valid() -> Column:
    cond = F.lit(True)
    for c in S.ORDER_REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def current_postings(raw_orders: DataFrame, market: Marketplace, *, with_version: bool = False, within: Sequence[str] = ()) -> DataFrame:
    """Current valid version of every posting id, cleaned, with no cursor applied.

    Here and below, ``within`` names further columns that tell states of the source apart; each state has a version of its own.
    """
    top = _top_versions(raw_orders.where(posting_is_valid()), within)
    cols = []
    for c in market.staged_order_columns:
        if c == "customerId":
            cols.append(F.coalesce(F.col("customerId"), F.lit(-1).cast("bigint")).alias("customerId"))
        elif c == "updateDate":
            cols.append(F.col("extracted_at").alias("updateDate"))
        else:
            cols.append(F.col(c))
    if with_version:
        cols.append(_rank_of(raw_orders.columns).alias(VERSION))
    return top.select(*cols, *within)


def stage_postings(
    raw_orders: DataFrame, market: Marketplace, since: datetime, *, with_version: bool = False
) -> DataFrame:
    """Rows of the posting staging table: current versions ordered at or after ``since``."""
    return current_postings(raw_orders, market, with_version=with_version).where(
        F.col("fromD") >= instant(since)
    )


def quarantined_postings(raw_orders: DataFrame, market: Marketplace, *, with_row: bool = False) -> DataFrame:
    """Distinct raw posting versions missing a required column, naming the columns.

    ``with_row`` adds the hash of the raw row, by which a stored quarantine tells versions apart.
    """
    missing = F.concat_ws(
        ",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in S.ORDER_REQUIRED]
    )
    return (
        raw_orders.where(~posting_is_valid())
        .distinct()
        .select(
            F.lit(market.name).alias("marketplace"),
            "id",
            "extracted_at",
            missing.alias("null_columns"),
            *([row_hash(raw_orders).alias(ROW)] if with_row else []),
        )
    )


# ---- order lines


def _clean_lines(top: DataFrame, with_version: bool, raw_columns: list[str], within: Sequence[str] = ()) -> DataFrame:
    cols = []
    for c in S.STG_ORDER_POSITION:
        if c == "salePrice":
            cols.append(F.coalesce(F.col("salePrice"), F.col("totalPrice")).alias("salePrice"))
        elif c == "updateDate":
            cols.append(F.col("extracted_at").alias("updateDate"))
        else:
            cols.append(F.col(c))
    if with_version:
        cols.append(_rank_of(raw_columns).alias(VERSION))
    return top.select(*cols, *within)


def current_lines(raw_lines: DataFrame, *, with_version: bool = False, within: Sequence[str] = ()) -> DataFrame:
    """Current version of every line id, with the sale-price fallback; no cursor applied."""
    return _clean_lines(_top_versions(raw_lines, within), with_version, raw_lines.columns, within)


def postings_in_cursor(raw_orders: DataFrame, since: datetime) -> DataFrame:
    """Ids of postings with some extract row ordered at or after ``since``."""
    return raw_orders.where(F.col("fromD") >= instant(since)).select("id").distinct()


def postings_outside(children: Sequence[DataFrame], raw_orders: DataFrame, since: datetime) -> DataFrame:
    """Ids of the postings of lines or returns (``children``) that are not inside the cursor, or were never extracted."""
    named = reduce(DataFrame.unionByName, [rows.select("orderId") for rows in children])
    inside = postings_in_cursor(raw_orders, since).withColumnRenamed("id", "orderId")
    return named.where(F.col("orderId").isNotNull()).distinct().join(inside, "orderId", "left_anti")


def _inside(rows: DataFrame, raw_orders: DataFrame, since: datetime, outside: DataFrame | None) -> DataFrame:
    """Lines or returns of postings inside the cursor. Taken before a ranking column is added, which would be shuffled too.

    ``outside`` is a stored result of ``postings_outside``. It mostly holds few ids, and then the rows stay where they are.
    """
    if outside is not None:
        return rows.where(F.col("orderId").isNotNull()).join(outside, "orderId", "left_anti")
    return rows.join(postings_in_cursor(raw_orders, since).withColumnRenamed("id", "orderId"), "orderId", "left_semi")


def stage_lines(
    raw_lines: DataFrame, raw_orders: DataFrame, since: datetime, *, with_version: bool = False, outside: DataFrame | None = None
) -> DataFrame:
    """Rows of the line staging table: current lines of postings inside the cursor."""
    return _clean_lines(_inside(_top_versions(raw_lines), raw_orders, since, outside), with_version, raw_lines.columns)


# ---- returns


def _named_returns(top: DataFrame, with_version: bool, raw_columns: list[str], within: Sequence[str] = ()) -> DataFrame:
    cols = [
        F.col("extracted_at").alias("updateDate") if c == "updateDate" else F.col(c)
        for c in S.STG_ORDER_RETURN
    ]
    if with_version:
        cols.append(_rank_of(raw_columns).alias(VERSION))
    return top.select(*cols, *within)


def current_returns(raw_returns: DataFrame, *, with_version: bool = False, within: Sequence[str] = ()) -> DataFrame:
    """Current version of every return record, bound by name; no NULL handling."""
    return _named_returns(_top_versions(raw_returns, within), with_version, raw_returns.columns, within)


def stage_returns(
    raw_returns: DataFrame, raw_orders: DataFrame, since: datetime, *, with_version: bool = False, outside: DataFrame | None = None
) -> DataFrame:
    """Rows of the return staging table: current returns of postings inside the cursor."""
    return _named_returns(_inside(_top_versions(raw_returns), raw_orders, since, outside), with_version, raw_returns.columns)
