"""Corrections of stored tables: changed statuses, drift and repair of the facts, and erased customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import instant, month_start
from tallyhouse.operators.compare import compare_tables
from tallyhouse.params import LoadParams
from tallyhouse.plans import facts, mart
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.store import VERSION, KeyedTable

UNKNOWN_CUSTOMER = -1
POSTING = ["orderNumber", "postingNumber", "customerId"]


def status_changes(old: DataFrame, new: DataFrame, order_types: DataFrame) -> DataFrame:
    """Facts whose status differs between two builds, or that only one build has.

    Descriptive columns come from ``new``, where it has the fact; names from ``order_types``.
    """
    columns = ["id", "typeId", "orderNumber", "postingNumber", "positionId"]
    found = compare_tables(old.select(*columns), new.select(*columns), "id", ignore=columns[2:])
    named = order_types.select(F.col("id").alias("new_type_id"), F.col("name").alias("new_name"), F.col("status").alias("new_status"))
    kept = F.coalesce("new", "old")
    return found.select(
        "id", *[kept[c].alias(c) for c in columns[2:]], F.col("old.typeId").alias("old_type_id"), F.col("new.typeId").alias("new_type_id"),
    ).join(named, "new_type_id", "left").select(
        "id", *columns[2:], "old_type_id", "new_type_id", "new_name", "new_status")


def fact_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Facts that ``old`` lacks, has in another form or has beyond ``new``, apart from their load times."""
    kept = F.coalesce("new", "old")
    return compare_tables(old, new, "id", ignore=["updateDate"]).select(
        "id", "difference", "changed_columns", month_start(kept["orderDate"]).alias("month"),
        *[kept[c].alias(c) for c in ("orderNumber", "postingNumber", "positionId", "price")])


def repair_facts(table: KeyedTable, new: DataFrame) -> None:
    """Make the stored facts equal ``new``, removing what it lacks.

    A stored fact that differs from its row in ``new`` at most in its load time stays as it is, so a second repair changes nothing.
    """
    names = [c for c in table.columns.fieldNames() if c != "id"]

    def repaired(rows: DataFrame) -> DataFrame:
        old = rows.select("id", F.struct(*names).alias("old"))
        wanted = new.select("id", F.struct(*names).alias("new"))
        same = F.col("old").isNotNull()
        for c in names:
            if c != "updateDate":
                same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
        return wanted.join(old, "id", "left").select("id", F.when(same, F.col("old")).otherwise(F.col("new")).alias("kept")).select("id", "kept.*")

    table.compact(change=repaired)


def erase_customers(wh: Warehouse, order_types: DataFrame, keep_since: datetime, params: LoadParams) -> None:
    """Make customers without a posting since ``keep_since`` unknown in all stored postings and facts.

    The postings are rewritten, also in the ranking column that holds their source values, and the facts are built again from
    them. Facts that a build no longer gives stay, without the erased customers. Earlier writes are no longer read
    by any name; those of this run are deleted, others are left to whoever owns the storage.
    """
    lost, postings = [], ("stg.wb_order", "stg.ozon_order")
    for name in postings:
        known = wh.read(name).where(F.col("customerId") != UNKNOWN_CUSTOMER)
        last = known.groupBy("customerId").agg(F.max("fromD").alias("last"))
        gone = last.where(F.col("last") < instant(keep_since)).select("customerId").checkpoint()
        # Reads the postings as they are now, whose files stay until the end.
        lost.append(known.join(gone, "customerId", "left_semi").select(*POSTING))
        wh[name].compact(change=lambda rows, gone=gone: _forget(rows, gone))
    stored = wh.read("dwh.order")

    def older(rebuilt: DataFrame) -> DataFrame | None:
        # Most tables have no such facts, so only ids are compared first.
        ids = stored.select("id").join(rebuilt.select("id"), "id", "left_anti").checkpoint()
        if ids.isEmpty():
            return None
        return _forget(stored.join(ids, "id", "left_semi"), lost[0].union(lost[1]).distinct())

    wh["dwh.order"].compact(change=lambda rows: facts.staged_facts(wh.read, order_types, params.load_ts), rest=older)
    for name in (*postings, "dwh.order"):
        wh[name].delete_replaced()
    if wh["dwh.sales_mart"].segment_names():
        current = mart.wide_facts(wh.read("dwh.order"), wh.read("dwh.type_order"), wh.read("dwh.marking"))
        wh["dwh.sales_mart"].compact(change=lambda rows: current)
        wh["dwh.sales_mart"].delete_replaced()


def _forget(rows: DataFrame, lost: DataFrame) -> DataFrame:
    """``rows`` with the customer unknown where they match a row of ``lost`` in all its columns."""
    marked = rows.join(lost.withColumn("lost", F.lit(True)), lost.columns, "left")
    unknown = F.lit(UNKNOWN_CUSTOMER).cast("bigint")
    out = marked.withColumn("customerId", F.when(F.col("lost"), unknown).otherwise(F.col("customerId")))
    if VERSION in rows.columns:
        out = out.withColumn(VERSION, F.when(F.col("lost"), F.col(VERSION).withField("customerId", unknown)).otherwise(F.col(VERSION)))
    return out.select(*rows.columns)
