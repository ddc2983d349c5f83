"""Partitioned JDBC reads of the marketplace order databases.

The order, order-line and return tables live in the marketplaces' own
databases (MySQL for WB, PostgreSQL for Ozon).  Each read pushes the cursor
into the source SQL, so only postings ordered at or after it leave the
database, and lines and returns are joined to those postings inside the
database.  Reads are split into ``partitions`` ranges of the key column, one
JDBC connection per task; the ranges cover only keys inside the cursor.  Order times are read
as the wall-clock times that the databases hold, whatever the machine's zone.  PostgreSQL keeps its names in lower case, MySQL
as declared; columns are bound to the declared extract schema by name, in any case.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import instant
from tallyhouse import schemas as S


@dataclass(frozen=True)
class JdbcSource:
    """Connection and naming of one marketplace database."""

    url: str
    schema: str = ""
    properties: dict[str, str] = field(default_factory=dict)

    def name(self, column: str) -> str:
        """A table or column name as the database writes it."""
        return f"`{column}`" if self.url.startswith("jdbc:mysql:") else f'"{column.lower()}"'

    def table(self, name: str) -> str:
        return f"{self.schema}.{self.name(name)}" if self.schema else self.name(name)


WB_COLUMNS = {
    "order": S.WB_ORDER_RAW.fieldNames()[:-1],
    "order_position": S.ORDER_POSITION_RAW.fieldNames()[:-1],
}
OZON_COLUMNS = {
    "order": S.OZON_ORDER_RAW.fieldNames()[:-1],
    "order_position": S.ORDER_POSITION_RAW.fieldNames()[:-1],
    # The source lists orderId before count, as the declared return schema does.
    "order_return": S.ORDER_RETURN_RAW.fieldNames()[:-1],
}


def _since_literal(since: datetime) -> str:
    return since.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")


def orders_query(src: JdbcSource, columns: list[str], since: datetime) -> str:
    """Postings ordered at or after the cursor."""
    cols = ", ".join(f"o.{src.name(c)}" for c in columns)
    return (f"(SELECT {cols} FROM {src.table('order')} o "
            f"WHERE o.{src.name('fromD')} >= '{_since_literal(since)}') src")


def children_query(src: JdbcSource, table: str, columns: list[str], since: datetime) -> str:
    """Lines or returns of postings inside the cursor, joined in the database."""
    cols = ", ".join(f"c.{src.name(c)}" for c in columns)
    return (f"(SELECT {cols} FROM {src.table(table)} c JOIN {src.table('order')} o "
            f"ON o.{src.name('id')} = c.{src.name('orderId')} WHERE o.{src.name('fromD')} >= '{_since_literal(since)}') src")


def _options(src: JdbcSource) -> dict[str, str]:
    """The source's connection properties. Its times carry no zone, so none is applied to them."""
    return {"preferTimestampNTZ": "true", **src.properties}


def key_bounds(spark: SparkSession, src: JdbcSource, query: str) -> tuple[int, int]:
    """The least id that ``query`` returns, and the first above its greatest; (0, 1) without rows.

    Ids rise with time, so ranges over the whole table would put a recent month into one or two tasks.
    """
    key = src.name("id")
    ends = f"(SELECT MIN({key}) AS low, MAX({key}) AS high FROM {query}) ends"
    low, high = spark.read.jdbc(src.url, ends, properties=_options(src)).first()
    return int(low or 0), int(high or 0) + 1


def read_partitioned(spark: SparkSession, src: JdbcSource, query: str, key: str,
                     bounds: tuple[int, int], partitions: int) -> DataFrame:
    """A JDBC read split into ``partitions`` ranges of ``key`` (bounds only shape the split)."""
    lo, hi = bounds
    return spark.read.jdbc(
        src.url, query, column=key, lowerBound=lo, upperBound=hi, numPartitions=partitions,
        properties=_options(src),
    )


def bind(df: DataFrame, name: str, extracted_at: datetime) -> DataFrame:
    """A source table as an extract: declared names and types, stamped with the extract time."""
    columns = S.RAW_SCHEMAS[name].fields[:-1]
    return df.select(*[F.col(c.name).cast(c.dataType).alias(c.name) for c in columns], instant(extracted_at).alias("extracted_at"))


def read_sources(spark: SparkSession, wb: JdbcSource, ozon: JdbcSource, since: datetime, partitions: int = 32) -> dict[str, DataFrame]:
    """The source tables of both marketplaces inside the cursor, by the names of their extracts."""
    found = {}
    for market, src, tables in (("wb", wb, WB_COLUMNS), ("ozon", ozon, OZON_COLUMNS)):
        for table, columns in tables.items():
            query = orders_query(src, columns, since) if table == "order" else children_query(src, table, columns, since)
            found[f"{market}_{table}"] = read_partitioned(spark, src, query, "id", key_bounds(spark, src, query), partitions)
    return found
