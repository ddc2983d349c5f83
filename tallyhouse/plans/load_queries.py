"""Load jobs run end to end into a fresh warehouse under the shared work folder.

Each function reads the landed tables under ``root``, writes a new
warehouse (its folder is named after the job and is unique per call) and
returns the job's report or the resulting table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.params import LoadParams
from tallyhouse.plans import audits, corrections, facts, loads, mart, profile, statuses
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import new_run_dir
from tallyhouse.sources.extracts import CatalogFeeds, OrderExtracts


def _report(spark: SparkSession, reports: list[loads.TableReport], columns: list[str]) -> DataFrame:
    rows = [tuple(getattr(r, c) for c in columns) for r in reports]
    schema = ", ".join(f"{c} {'string' if c == 'table_name' else 'bigint'}" for c in columns)
    return spark.createDataFrame(rows, schema)


def load_wb_staging(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, "load_wb_staging"))
    reports = loads.stage_wb(wh, OrderExtracts.read(spark, root), params)
    return _report(spark, reports, ["table_name", "rows", "quarantined"])


def load_ozon_staging(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, "load_ozon_staging"))
    reports = loads.stage_ozon(wh, OrderExtracts.read(spark, root), params)
    return _report(spark, reports, ["table_name", "rows", "quarantined"])


def load_catalog_staging(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, "load_catalog_staging"))
    reports = loads.stage_catalog(wh, CatalogFeeds.read(spark, root), params)
    return _report(spark, reports, ["table_name", "rows", "bad_bodies", "bad_records"])


def load_product_dimensions(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, "load_product_dimensions"))
    loads.stage_catalog(wh, CatalogFeeds.read(spark, root), params)
    return _report(spark, loads.publish_dimensions(wh, params), ["table_name", "rows"])


def warehouse_run(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, "warehouse_run"))
    reports = loads.warehouse_run(wh, OrderExtracts.read(spark, root), CatalogFeeds.read(spark, root), params)
    return _report(spark, reports, ["table_name", "rows"])


def order_fact_table(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    """Stage both marketplaces, publish the facts, and return the fact table."""
    wh = Warehouse(spark, new_run_dir(spark, "order_fact_table"))
    loads.order_load(wh, OrderExtracts.read(spark, root), params)
    return wh.read("dwh.order")


def order_facts_two_loads(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, new_run_dir(spark, "order_facts_two_loads"))
    return loads.two_loads(
        wh,
        OrderExtracts.read(spark, root),
        first=LoadParams(since=datetime(2020, 1, 1), load_ts=datetime(2024, 1, 1)),
        second=LoadParams(since=datetime(2023, 1, 1), load_ts=datetime(2025, 2, 1)),
        first_cutoff=datetime(2024, 1, 1),
    )


def _backfilled(spark: SparkSession, root: str, job: str) -> Warehouse:
    wh = Warehouse(spark, new_run_dir(spark, job))
    loads.backfill(wh, OrderExtracts.read(spark, root), datetime(2020, 1, 1), datetime(2024, 12, 1))
    return wh


def monthly_backfill_facts(spark: SparkSession, root: str) -> DataFrame:
    return _backfilled(spark, root, "monthly_backfill_facts").read("dwh.order")


def fact_table_at_time(spark: SparkSession, root: str, run: datetime = datetime(2022, 12, 1)) -> DataFrame:
    """The fact table as the monthly run for ``run`` left it, read back after all later runs."""
    return loads.facts_after(_backfilled(spark, root, "fact_table_at_time"), run)


def backfill_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """What the monthly runs left missing or stale, compared with a full reload."""
    return corrections.fact_drift(monthly_backfill_facts(spark, root), order_fact_table(spark, root))


def repair_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """The fact table of the monthly runs after its repair from a full reload."""
    table = _backfilled(spark, root, "repair_fact_table")["dwh.order"]
    corrections.repair_facts(table, order_fact_table(spark, root))
    return table.read()


def correct_order_statuses(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    """Facts whose status changes when the status table is corrected by two later loads."""
    wh = Warehouse(spark, new_run_dir(spark, "correct_order_statuses"))
    extracts = OrderExtracts.read(spark, root)
    renamed = spark.createDataFrame(statuses.RENAMED_OZON_TYPES, extracts.order_types.schema)
    for rows in (extracts.order_types, statuses.standard_order_types(spark), renamed):
        loads.correct_statuses(wh, rows, params)
    loads.order_load(wh, extracts, params)
    corrected = wh.read("dwh.type_order")
    return corrections.status_changes(wh.read("dwh.order"), loads.batch_facts(wh, corrected, params), corrected)


def erase_inactive_customers(spark: SparkSession, root: str, keep_since: datetime = datetime(2022, 1, 1),
                             params: LoadParams = LoadParams()) -> DataFrame:
    """The fact table after customers without a posting since ``keep_since`` were erased from all stored tables."""
    wh = Warehouse(spark, new_run_dir(spark, "erase_inactive_customers"))
    extracts = OrderExtracts.read(spark, root)
    loads.order_load(wh, extracts, params)
    corrections.erase_customers(wh, extracts.order_types, keep_since, params)
    return wh.read("dwh.order")


def _whole_run(spark: SparkSession, root: str, job: str, params: LoadParams) -> Warehouse:
    wh = Warehouse(spark, new_run_dir(spark, job))
    loads.warehouse_run(wh, OrderExtracts.read(spark, root), CatalogFeeds.read(spark, root), params, report=False)
    return wh


def warehouse_column_profile(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    """NULLs and defaulted values in every column that the warehouse stores."""
    return profile.column_profile(_whole_run(spark, root, "warehouse_column_profile", params))


def sales_mart(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    """The stored join of the facts with their status and product dimensions."""
    return mart.refresh(_whole_run(spark, root, "sales_mart", params), params.batch_name)


def compact_fact_table(spark: SparkSession, root: str, params: LoadParams = LoadParams()) -> DataFrame:
    """Store the fact table as several batches, compact it, and read the compacted copy."""
    wh = Warehouse(spark, new_run_dir(spark, "compact_fact_table"))
    extracts = OrderExtracts.read(spark, root)
    staged = facts.StagedOrders(extracts, params.since)
    table = wh["dwh.order"]
    table.upsert(facts.reduce_facts(facts.wb_facts_candidates(staged, params.load_ts)), "wb", cluster=False)
    table.upsert(facts.reduce_facts(facts.ozon_facts_candidates(staged, params.load_ts)), "ozon", cluster=False)
    table.compact()
    return table.read()


def superseded_return_rows(spark: SparkSession, root: str) -> DataFrame:
    """Return rows of the two-load fact table that a later load re-keyed."""
    return audits.superseded_returns(order_facts_two_loads(spark, root))
