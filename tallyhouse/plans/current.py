"""Current postings and sold lines of both marketplaces, the base of the reports.

*Current postings* are the rows of the posting staging tables for a cursor.
*Sold lines* are priced staged lines (totalPrice > 0) whose current posting
is selling: its status is set and not exactly the marketplace's cancel
value.  Joining current lines to current postings gives exactly the staged
lines of those postings, so no separate cursor semi-join is needed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans import staging
from tallyhouse.plans.marketplaces import MARKETPLACES, Marketplace
from tallyhouse.sources.extracts import OrderExtracts


def _raw_orders(extracts: OrderExtracts, market: Marketplace) -> DataFrame:
    return getattr(extracts, market.orders)


def _raw_lines(extracts: OrderExtracts, market: Marketplace) -> DataFrame:
    return getattr(extracts, market.lines)


def postings(extracts: OrderExtracts, since: datetime) -> DataFrame:
    """Current postings of both marketplaces with a common status layout."""
    parts = []
    for m in MARKETPLACES:
        p = staging.stage_postings(_raw_orders(extracts, m), m, since)
        parts.append(
            p.select(
                F.lit(m.name).alias("marketplace"),
                "id", "orderNumber", "fromD", "toD", "totalPrice", "customerId", "postingNumber",
                F.col(m.status_col).alias("status_name"),
                m.status_detail().alias("status_detail"),
                m.selling().alias("selling"),
                m.cancelled().alias("cancelled"),
            )
        )
    return parts[0].unionByName(parts[1])


def staged_lines(extracts: OrderExtracts, since: datetime) -> DataFrame:
    """Staged lines of both marketplaces (current lines of postings inside the cursor)."""
    parts = []
    for m in MARKETPLACES:
        l = staging.stage_lines(_raw_lines(extracts, m), _raw_orders(extracts, m), since)
        parts.append(l.withColumn("marketplace", F.lit(m.name)))
    return parts[0].unionByName(parts[1])


def lines_with_postings(extracts: OrderExtracts, since: datetime) -> DataFrame:
    """Current lines joined to their current posting (same marketplace)."""
    parts = []
    for m in MARKETPLACES:
        l = staging.current_lines(_raw_lines(extracts, m))
        parts.append(l.withColumn("marketplace", F.lit(m.name)))
    lines = parts[0].unionByName(parts[1])
    p = postings(extracts, since).select(
        "marketplace", F.col("id").alias("orderId"), "orderNumber", "postingNumber", "fromD", "toD",
        F.col("totalPrice").alias("headerTotal"), "customerId", "status_name", "status_detail",
        "selling", "cancelled",
    )
    return lines.join(p, ["marketplace", "orderId"])


def sold_lines(extracts: OrderExtracts, since: datetime) -> DataFrame:
    """Priced lines of selling current postings, both marketplaces."""
    return lines_with_postings(extracts, since).where((F.col("totalPrice") > 0) & F.col("selling"))
