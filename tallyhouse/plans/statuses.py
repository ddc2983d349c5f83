"""The order-status lookup and its standard seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas as S
from tallyhouse.operators.latest import insert_if_absent
from tallyhouse.sources.extracts import read_extract

# The warehouse's standard status rows (id, name, status, src), verbatim,
# including the 'DEFAULD' spelling of the unknown row's source and both
# 'cancelled' and 'canceled'.  WB rows map a (wbStatus,
# wbOrderCustomerStatus) pair; OZON rows map an ozonStatus.
STANDARD_ORDER_TYPES = [
    (-1, "Неопределено", "Неопределено", "DEFAULD"),
    (1, "complete", "delivered", "WB"),
    (2, "complete", "sold", "WB"),
    (3, "complete", "cancelled", "WB"),
    (4, "cancel", "canceled", "WB"),
    (5, "complete", "returning", "WB"),
    (6, "in_process", "cancelled", "WB"),
    (7, "complete", "canceled_by_client", "WB"),
    (8, "complete", "sorted", "WB"),
    (9, "new", "canceled_by_client", "WB"),
    (10, "complete", "canceled", "WB"),
    (11, "complete", "defect", "WB"),
    (12, "complete", "ready_for_pickup", "WB"),
    (13, "new", "declined_by_client", "WB"),
    (14, "complete", "waiting", "WB"),
    (15, "delivered", "delivered", "OZON"),
    (16, "cancelled", "cancelled", "OZON"),
    (17, "delivering", "delivering", "OZON"),
    (18, "awaiting_packaging", "awaiting_packaging", "OZON"),
]

# Ozon status names as its postings now carry them, for the ids that older loads gave to other texts.
RENAMED_OZON_TYPES = [
    (22, "awaiting_deliver", "awaiting_deliver", "OZON"),
    (23, "client_arbitration", "client_arbitration", "OZON"),
]


def standard_order_types(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(STANDARD_ORDER_TYPES, S.ORDER_TYPES)


def seed(existing: DataFrame) -> DataFrame:
    """Existing status rows unchanged, plus standard rows whose id is absent; repeatable."""
    return insert_if_absent(existing, standard_order_types(existing.sparkSession), ["id"])


def seed_order_types(spark: SparkSession, root: str) -> DataFrame:
    return seed(read_extract(spark, root, "order_types"))
