"""What differs between the two marketplaces.

WB postings carry a status pair (``wbStatus``, ``wbOrderCustomerStatus``);
Ozon postings carry one ``ozonStatus``.  Everything else (lines, cleaning,
keys) is shared, so jobs take a ``Marketplace`` and one code path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse import schemas as S


@dataclass(frozen=True)
class Marketplace:
    name: str
    orders: str
    lines: str
    status_col: str
    detail_col: str | None
    cancel_value: str
    staged_order_columns: tuple[str, ...]

    def selling(self, prefix: str = "") -> Column:
        """A posting is selling when its status is set and is not exactly the cancel value."""
        status = F.col(prefix + self.status_col)
        return status.isNotNull() & (status != F.lit(self.cancel_value))

    def cancelled(self, prefix: str = "") -> Column:
        return F.coalesce(F.col(prefix + self.status_col) == F.lit(self.cancel_value), F.lit(False))

    def status_detail(self, prefix: str = "") -> Column:
        if self.detail_col is None:
            return F.lit(None).cast("string")
        return F.col(prefix + self.detail_col)


WB = Marketplace(
    name="WB",
    orders="wb_order",
    lines="wb_order_position",
    status_col="wbStatus",
    detail_col="wbOrderCustomerStatus",
    cancel_value="cancel",
    staged_order_columns=tuple(S.STG_WB_ORDER),
)

OZON = Marketplace(
    name="OZON",
    orders="ozon_order",
    lines="ozon_order_position",
    status_col="ozonStatus",
    detail_col=None,
    cancel_value="cancelled",
    staged_order_columns=tuple(S.STG_OZON_ORDER),
)

MARKETPLACES = (WB, OZON)
