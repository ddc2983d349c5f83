"""The warehouse's stored tables under one root folder.

Staging tables (``stg.*``) hold one current row per source id, ranked on the
raw source version; warehouse tables (``dwh.*``) hold the published facts,
dimensions and status lookup.  Quarantine tables are append-only, one
segment per load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse import schemas as S
from tallyhouse.functions.times import month_start
from tallyhouse.sources.store import AppendTable, KeyedTable


class Warehouse:
    """Handles to every table of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

        def keyed(name: str, columns: T.StructType, order: list[str], partitions=None) -> KeyedTable:
            return KeyedTable(spark, f"{self.root}/{name.replace('.', '/')}", columns, ["id"], order, partitions,
                              required=S.REQUIRED.get(name, ["id"]), defaults=S.DEFAULTS.get(name))

        versioned = {
            "stg.wb_order": S.STG_WB_ORDER,
            "stg.wb_order_position": S.STG_ORDER_POSITION,
            "stg.ozon_order": S.STG_OZON_ORDER,
            "stg.ozon_order_position": S.STG_ORDER_POSITION,
            "stg.ozon_order_return": S.STG_ORDER_RETURN,
            "stg.marking": S.STG_MARKING,
            "stg.position": S.STG_POSITION,
            "dwh.marking": S.STG_MARKING,
            "dwh.position": S.STG_POSITION,
        }
        self.tables: dict[str, KeyedTable] = {
            name: keyed(name, S.table_schema(columns), S.RETURN_RANK_ORDER if name == "stg.ozon_order_return" else ["updateDate"])
            for name, columns in versioned.items()}
        # Status rows carry no version: the row loaded last replaces the whole earlier one.
        self.tables["dwh.type_order"] = keyed("dwh.type_order", S.ORDER_TYPES, [])
        self.tables["dwh.order"] = keyed("dwh.order", S.FACT_SCHEMA, ["updateDate", *S.FACT_TIE_ORDER],
                                         {"order_month": month_start(F.col("orderDate"))})
        self.tables["dwh.sales_mart"] = keyed("dwh.sales_mart", S.MART_SCHEMA, [])
        self.order_quarantine = AppendTable(spark, f"{self.root}/quarantine/order_versions", S.ORDER_QUARANTINE)
        self.feed_body_quarantine = AppendTable(spark, f"{self.root}/quarantine/feed_bodies", S.FEED_BODY_QUARANTINE)
        self.feed_record_quarantine = AppendTable(
            spark, f"{self.root}/quarantine/feed_records", S.FEED_RECORD_QUARANTINE
        )
        self.steps = AppendTable(
            spark, f"{self.root}/_steps", S._schema(("run", T.StringType()), ("step", T.StringType()))
        )
        self.mart_sources = AppendTable(
            spark, f"{self.root}/_mart_sources", S._schema(("source", T.StringType()), ("write", T.StringType()))
        )

    def __getitem__(self, name: str) -> KeyedTable:
        return self.tables[name]

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read()

    def row_count(self, name: str) -> int:
        return self.tables[name].read().count()

    # ---- resumable runs

    END = "end"

    def open_run(self, name: str) -> str:
        """The name of the unfinished run called ``name``, or that of a new one."""
        ended = self.steps.read().where((F.col("step") == self.END) & F.col("run").startswith(f"{name}#")).select("run").distinct().count()
        return f"{name}#{ended + 1}"

    def finished_steps(self, run: str) -> set[str]:
        rows = self.steps.read().where(F.col("run") == run).select("step").collect()
        return {r.step for r in rows}

    def mark_finished(self, run: str, step: str) -> None:
        marker = self.spark.createDataFrame([(run, step)], "run string, step string")
        self.steps.append(marker, f"{run}-{step}")
