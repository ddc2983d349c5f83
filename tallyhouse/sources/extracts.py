"""Readers for landed source extracts.

Each source table lands as Parquet under one root, named ``<table>.parquet``
(a file or a directory of part files).  Tables are always read with their
declared schema; Spark then prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import instant
from tallyhouse.schemas import RAW_SCHEMAS


def read_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class OrderExtracts:
    """The raw order-side tables of both marketplaces plus the status lookup."""

    wb_order: DataFrame
    wb_order_position: DataFrame
    ozon_order: DataFrame
    ozon_order_position: DataFrame
    ozon_order_return: DataFrame
    order_types: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "OrderExtracts":
        return cls(**{f.name: read_extract(spark, root, f.name) for f in fields(cls)})

    def as_of(self, cutoff: datetime) -> "OrderExtracts":
        """The source state at ``cutoff``: only versions extracted before it.

        ``order_types`` is a lookup without versions and stays whole.
        """
        before = F.col("extracted_at") < instant(cutoff)
        return OrderExtracts(
            wb_order=self.wb_order.where(before),
            wb_order_position=self.wb_order_position.where(before),
            ozon_order=self.ozon_order.where(before),
            ozon_order_position=self.ozon_order_position.where(before),
            ozon_order_return=self.ozon_order_return.where(before),
            order_types=self.order_types,
        )

    def with_order_types(self, order_types: DataFrame) -> "OrderExtracts":
        return OrderExtracts(
            wb_order=self.wb_order,
            wb_order_position=self.wb_order_position,
            ozon_order=self.ozon_order,
            ozon_order_position=self.ozon_order_position,
            ozon_order_return=self.ozon_order_return,
            order_types=order_types,
        )


@dataclass(frozen=True)
class CatalogFeeds:
    """Landed responses of the catalogue's marking and position endpoints."""

    marking_feed: DataFrame
    position_feed: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "CatalogFeeds":
        return cls(**{f.name: read_extract(spark, root, f.name) for f in fields(cls)})
