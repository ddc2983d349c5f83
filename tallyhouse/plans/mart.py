"""The sales mart: facts joined with their status and product dimensions, stored for dashboards.

The mart has one row per fact. It remembers which writes of the facts and dimensions it has seen, so a refresh
joins only facts that were written, or whose status or marking was written, since the one before. The
result equals a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas as S
from tallyhouse.functions.times import month_start
from tallyhouse.plans.facts import RETURN_TYPE_ID
from tallyhouse.plans.warehouse import Warehouse

# Sources of the mart, and the fact column that holds each one's key.
SOURCES = {"dwh.order": "id", "dwh.type_order": "typeId", "dwh.marking": "positionId"}
MARKING_COLUMNS = ["typeName", "typeCode", "country", "season", "color"]


def wide_facts(facts: DataFrame, order_types: DataFrame, markings: DataFrame) -> DataFrame:
    """Facts with the names of their status and the marking of their good; NULL where a dimension has no such row."""
    status = order_types.select(F.col("id").alias("typeId"), F.col("name").alias("status_name"), F.col("status").alias("status_detail"))
    marking = markings.select(F.col("id").alias("positionId"), *MARKING_COLUMNS)
    rows = facts.join(status, "typeId", "left").join(marking, "positionId", "left")
    rows = rows.withColumn("month", month_start("orderDate")).withColumn(
        "is_return", F.coalesce(F.col("typeId") == RETURN_TYPE_ID, F.lit(False)))
    return rows.select(*S.MART_SCHEMA.fieldNames())


def refresh(wh: Warehouse, name: str) -> DataFrame:
    """Apply the writes since the last refresh to the stored mart, under the segment ``name``, and return the mart."""
    seen = {(r.source, r.write) for r in wh.mart_sources.read().collect()}
    fresh = {t: [n for n in wh[t].segment_names() if (t, n) not in seen] for t in SOURCES}
    facts = wh.read("dwh.order")
    if seen:
        ids = [facts.join(wh[t].read_segments(new).select(F.col("id").alias(key)), key, "left_semi").select("id")
               for t, key in SOURCES.items() if (new := fresh[t])]
        if not ids:
            return wh.read("dwh.sales_mart")
        changed = ids[0]
        for more in ids[1:]:
            changed = changed.union(more)
        facts = facts.join(changed, "id", "left_semi")
    wh["dwh.sales_mart"].upsert(wide_facts(facts, wh.read("dwh.type_order"), wh.read("dwh.marking")), name, once=True)
    log = [(t, n) for t, names in fresh.items() for n in names]
    wh.mart_sources.append(wh.spark.createDataFrame(log, wh.mart_sources.columns), name)
    return wh.read("dwh.sales_mart")
