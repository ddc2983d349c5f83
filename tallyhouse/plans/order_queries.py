"""Staging and fact results computed from landed extracts under one root.

Each function takes a session and the folder holding the landed tables and
returns the rows the corresponding warehouse table holds after a load with
the standard parameters (cursor 2020-01-01, load time 2025-02-01).  The
write-side jobs in ``plans.loads`` store exactly these frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.params import LoadParams
from tallyhouse.plans import facts, staging
from tallyhouse.plans.marketplaces import OZON, WB
from tallyhouse.sources.extracts import OrderExtracts, read_extract


def stage_wb_orders(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    return staging.stage_postings(read_extract(spark, root, "wb_order"), WB, params.since)


def stage_ozon_orders(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    return staging.stage_postings(read_extract(spark, root, "ozon_order"), OZON, params.since)


def stage_wb_order_positions(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    return staging.stage_lines(
        read_extract(spark, root, "wb_order_position"), read_extract(spark, root, "wb_order"), params.since
    )


def stage_ozon_order_positions(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    return staging.stage_lines(
        read_extract(spark, root, "ozon_order_position"), read_extract(spark, root, "ozon_order"), params.since
    )


def stage_ozon_order_returns(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    return staging.stage_returns(
        read_extract(spark, root, "ozon_order_return"), read_extract(spark, root, "ozon_order"), params.since
    )


def wb_order_facts(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    staged = facts.StagedOrders(OrderExtracts.read(spark, root), params.since)
    return facts.reduce_facts(facts.wb_facts_candidates(staged, params.load_ts))


def ozon_sale_facts(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    staged = facts.StagedOrders(OrderExtracts.read(spark, root), params.since)
    rows = facts.ozon_sale_rows(
        staged.ozon_postings(), staged.ozon_lines(), staged.extracts.order_types, params.load_ts
    )
    return facts.reduce_facts(rows)


def ozon_return_facts(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    staged = facts.StagedOrders(OrderExtracts.read(spark, root), params.since)
    rows = facts.ozon_return_rows(
        staged.ozon_postings(), staged.ozon_lines(), staged.ozon_returns(), params.load_ts
    )
    return facts.reduce_facts(rows)


def ozon_order_facts(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    staged = facts.StagedOrders(OrderExtracts.read(spark, root), params.since)
    return facts.reduce_facts(facts.ozon_facts_candidates(staged, params.load_ts))


def order_fact_rows(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    """The fact table of one load, computed without writing it."""
    return facts.order_facts(OrderExtracts.read(spark, root), params.since, params.load_ts)
