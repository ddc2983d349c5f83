"""Stored tables keep every write, and time literals do not depend on the machine's zone."""

import os
import time
from datetime import datetime

from pyspark.sql import types as T

from tallyhouse.functions.times import instant
from tallyhouse.sources.store import AppendTable, KeyedTable

COLUMNS = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.LongType())])


def rows(spark, *values):
    return spark.createDataFrame(list(values), COLUMNS)


def test_writes_under_one_name_add_up(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", COLUMNS, ["id"], ["v"])
    table.upsert(rows(spark, (1, 1), (2, 5)), "load")
    table.upsert(rows(spark, (2, 4), (3, 1)), "load")
    assert sorted(map(tuple, table.read().collect())) == [(1, 1), (2, 5), (3, 1)]
    assert sorted(map(tuple, table.read_segment("load").collect())) == [(1, 1), (2, 5), (3, 1)]


def test_a_rerun_after_compaction_is_visible(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", COLUMNS, ["id"], ["v"])
    table.upsert(rows(spark, (1, 1)), "load")
    table.compact()
    table.upsert(rows(spark, (1, 2), (4, 1)), "load")
    assert sorted(map(tuple, table.read().collect())) == [(1, 2), (4, 1)]


def _reduces(df):
    return "Aggregate" in df._jdf.queryExecution().optimizedPlan().toString()


def test_one_write_without_repeated_keys_is_read_as_it_is(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", COLUMNS, ["id"], ["v"])
    table.upsert(rows(spark, (1, 1), (2, 5)), "a", once=True)
    assert not _reduces(table.read()) and not _reduces(table.read_segment("a"))
    table.upsert(rows(spark, (2, 6)), "b", once=True)
    assert _reduces(table.read()) and not _reduces(table.read_segment("b")) and not _reduces(table.read_until("a"))
    assert sorted(map(tuple, table.read().collect())) == [(1, 1), (2, 6)]
    table.compact()
    assert not _reduces(table.read()) and table.read().count() == 2
    table.upsert(rows(spark, (2, 7)), "c", once=True)
    assert sorted(map(tuple, table.read().collect())) == [(1, 1), (2, 7)]


def test_ranks_are_stored_only_where_they_differ_from_the_row(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", COLUMNS, ["id"], ["v"])
    table.upsert(rows(spark, (1, 1), (2, 5)), "own")
    table.upsert(rows(spark, (1, 0), (2, 6)).selectExpr("*", "struct(if(id = 1, 9L, v) AS v) AS _version"), "brought")
    stored = spark.read.parquet(f"{scratch}/t/segments").where("_version IS NOT NULL")
    assert [tuple(r) for r in stored.select("id", "v", "_version.v").collect()] == [(1, 0, 9)]
    for _ in range(2):
        found = table.read_with_version().select("id", "v", "_version.v").collect()
        assert sorted(map(tuple, found)) == [(1, 0, 9), (2, 6, 6)]
        table.compact()


def test_appended_rows_count_once_per_segment(spark, scratch):
    table = AppendTable(spark, f"{scratch}/a", COLUMNS)
    for values in ([(1, 1)], [(1, 1), (2, 1)]):
        table.append(rows(spark, *values), "load")
    assert sorted(map(tuple, table.read().collect())) == [(1, 1, "load"), (2, 1, "load")]


def test_instants_ignore_the_machine_zone(spark):
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "Asia/Tokyo"
        time.tzset()
        found = spark.range(1).select(instant(datetime(2020, 1, 1)).cast("string")).first()[0]
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert found == "2020-01-01 00:00:00"
