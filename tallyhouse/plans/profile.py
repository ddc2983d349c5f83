"""What the stored tables hold in each declared column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas as S
from tallyhouse.plans.warehouse import Warehouse

PROFILED = list(S.REQUIRED)


def column_profile(wh: Warehouse) -> DataFrame:
    """Per table and column: whether it is required, its default, and how many rows are NULL or equal the default."""
    return reduce(DataFrame.unionByName, [_table_profile(wh, name) for name in PROFILED])


def _table_profile(wh: Warehouse, name: str) -> DataFrame:
    table, found = wh[name], []
    counts = [F.count("*").alias("rows")]
    for i, field in enumerate(table.columns.fields):
        default = table.defaults.get(field.name)
        counts += [F.count_if(F.col(field.name).isNull()).alias(f"nulls_{i}"),
                   (F.lit(0) if default is None else F.count_if(F.col(field.name) == F.lit(default))).cast("bigint").alias(f"default_{i}")]
        found.append(F.struct(
            F.lit(field.name).alias("column_name"), F.lit(i + 1).alias("position"), F.lit(field.name in table.required).alias("required"),
            F.lit(None if default is None else str(default)).cast("string").alias("default_value"), F.col("rows"),
            F.col(f"nulls_{i}").alias("nulls"), F.col(f"default_{i}").alias("default_rows")))
    return table.read().agg(*counts).select(F.lit(name).alias("table_name"), F.inline(F.array(*found)))
