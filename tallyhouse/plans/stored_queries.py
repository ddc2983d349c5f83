"""Single tables loaded into a fresh warehouse and read back.

Each function runs the load steps of one table on the landed tables under ``root`` and returns the
table as it is then stored. The warehouse's folder is unique per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas as S
from tallyhouse.params import LoadParams
from tallyhouse.plans import catalog, facts, loads, staging
from tallyhouse.plans.marketplaces import MARKETPLACES, OZON, WB, Marketplace
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import new_run_dir
from tallyhouse.sources.extracts import OrderExtracts, read_extract

DEFAULT = LoadParams()


def _postings(spark: SparkSession, root: str, market: Marketplace, params: LoadParams) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, f"stage_{market.orders}s"))
    loads.load_postings(wh, OrderExtracts.read(spark, root), market, params)
    return wh.read(f"stg.{market.orders}")


def _lines(spark: SparkSession, root: str, market: Marketplace, params: LoadParams) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, f"stage_{market.lines}s"))
    loads.load_lines(wh, OrderExtracts.read(spark, root), market, params)
    return wh.read(f"stg.{market.lines}")


def stage_wb_orders(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    return _postings(spark, root, WB, params)


def stage_ozon_orders(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    return _postings(spark, root, OZON, params)


def stage_wb_order_positions(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    return _lines(spark, root, WB, params)


def stage_ozon_order_positions(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    return _lines(spark, root, OZON, params)


def stage_ozon_order_returns(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, "stage_ozon_order_returns"))
    loads.load_returns(wh, OrderExtracts.read(spark, root), params)
    return wh.read("stg.ozon_order_return")


def quarantine_order_versions(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    """Raw posting versions missing a required column, over all dates, as the quarantine lists them."""
    wh = Warehouse(spark, new_run_dir(spark, "quarantine_order_versions"))
    extracts = OrderExtracts.read(spark, root)
    for m in MARKETPLACES:
        rows = staging.quarantined_postings(getattr(extracts, m.orders), m, with_row=True)
        wh.order_quarantine.append(rows, f"{m.name.lower()}-{params.batch_name}")
    return wh.order_quarantine.read().select(*S.ORDER_QUARANTINE.fieldNames())


def wb_order_facts(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    """The fact table after a load of WB alone."""
    wh = Warehouse(spark, new_run_dir(spark, "wb_order_facts"))
    extracts = OrderExtracts.read(spark, root)
    loads.stage_wb(wh, extracts, params, report=False)
    rows = facts.wb_fact_rows(wh.read("stg.wb_order"), wh.read("stg.wb_order_position"), extracts.order_types, params.load_ts)
    wh["dwh.order"].upsert(facts.reduce_facts(rows), params.batch_name)
    return wh.read("dwh.order")


def ozon_order_facts(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    """The fact table after a load of Ozon alone: sales and returns."""
    wh = Warehouse(spark, new_run_dir(spark, "ozon_order_facts"))
    extracts = OrderExtracts.read(spark, root)
    loads.stage_ozon(wh, extracts, params, report=False)
    loads.publish_facts(wh, extracts.order_types, params, report=False)
    return wh.read("dwh.order")


def seed_order_types(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    """The status table with the standard rows that it lacked."""
    wh = Warehouse(spark, new_run_dir(spark, "seed_order_types"))
    loads.seed_statuses(wh, read_extract(spark, root, "order_types"), params)
    return wh.read("dwh.type_order")


def _feed(spark: SparkSession, root: str, job: str, spec: catalog.FeedSpec, params: LoadParams) -> Warehouse:
    wh = Warehouse(spark, new_run_dir(spark, job))
    loads.load_feed(wh, read_extract(spark, root, f"{spec.name}_feed"), spec, params)
    return wh


def stage_catalog_markings(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    return _feed(spark, root, "stage_catalog_markings", catalog.MARKINGS, params).read("stg.marking")


def stage_catalog_positions(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    return _feed(spark, root, "stage_catalog_positions", catalog.POSITIONS, params).read("stg.position")


def marking_dimension(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    wh = _feed(spark, root, "marking_dimension", catalog.MARKINGS, params)
    loads.load_dimension(wh, "marking", params)
    return wh.read("dwh.marking")


def position_dimension(spark: SparkSession, root: str, params: LoadParams = DEFAULT) -> DataFrame:
    wh = _feed(spark, root, "position_dimension", catalog.POSITIONS, params)
    loads.load_dimension(wh, "position", params)
    return wh.read("dwh.position")
