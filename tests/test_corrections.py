"""Required columns, load order, corrections and the mart of the stored tables."""

from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F

from tallyhouse import schemas as S
from tallyhouse.operators.compare import compare_tables
from tallyhouse.params import LoadParams
from tallyhouse.plans import corrections, load_queries as lq, loads, mart, order_queries as oq, profile
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import CatalogFeeds, OrderExtracts
from tallyhouse.sources.store import AppendTable, KeyedTable
from tests.frames import assert_same_rows


def _same(a, b):
    assert_same_rows(a.toPandas(), b.select(*a.columns).toPandas())


def test_writes_are_held_to_required_columns_and_defaults(spark, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.createDataFrame(
        [(1, 1.5, "coat", "c", None, datetime(2024, 1, 1)), (2, 1.0, None, "c", "red", datetime(2024, 1, 1)), (None, 1.0, "hat", None, "red", None)],
        "id long, weight double, typeName string, typeCode string, color string, lastDate timestamp_ntz")
    assert wh["dwh.marking"].upsert(rows.withColumn("updateDate", F.lit(datetime(2024, 2, 1)).cast("timestamp_ntz")), "load")
    stored = wh.read("dwh.marking").collect()
    # Left out columns take their default; a NULL that was given stays.
    assert [(r.id, r.country, r.season, r.color) for r in stored] == [(1, "-1", "-1", None)]
    rejected = wh["dwh.marking"].rejected.read().select("id", "null_columns").collect()
    assert {tuple(r) for r in rejected} == {(2, "typeName"), (None, "id,typeCode,lastDate")}
    assert not wh["dwh.marking"].upsert(rows.limit(0).withColumn("updateDate", F.lit(None).cast("timestamp_ntz")), "empty")


def test_the_row_loaded_last_wins(spark, scratch):
    wh = Warehouse(spark, scratch)
    for name, status in (("z", "z"), ("a", None), ("a", None)):
        loads.correct_statuses(wh, spark.createDataFrame([(5, name, status, "WB")], S.ORDER_TYPES), LoadParams())
    assert [tuple(r) for r in wh.read("dwh.type_order").collect()] == [(5, "a", None, "WB")]
    wh["dwh.type_order"].compact()
    loads.correct_statuses(wh, spark.createDataFrame([(5, "A", "x", None)], S.ORDER_TYPES), LoadParams())
    assert [tuple(r) for r in wh.read("dwh.type_order").collect()] == [(5, "A", "x", None)]


def test_a_repeated_bad_version_is_listed_once(spark, scratch):
    table = AppendTable(spark, f"{scratch}/q", S.ORDER_QUARANTINE, once=True)
    row = spark.createDataFrame([("WB", 1, None, "fromD")], S.ORDER_QUARANTINE).withColumn("_row", F.lit(7))
    table.append(row, "e2")
    table.append(row, "e1")
    assert [r.segment for r in table.read().collect()] == ["e1"]


def test_column_profile_agrees_with_the_tables(spark, odd, scratch):
    wh = Warehouse(spark, scratch)
    reports = loads.warehouse_run(wh, OrderExtracts.read(spark, odd), CatalogFeeds.read(spark, odd), LoadParams())
    found = profile.column_profile(wh).toPandas()
    assert dict(zip(found.table_name, found["rows"])) == {r.table_name: r.rows for r in reports}
    assert not found[found.required].nulls.any()
    for name in ("stg.marking", "dwh.order", "stg.ozon_order"):
        table = wh.read(name).toPandas()
        part = found[found.table_name == name].sort_values("position")
        assert list(part.column_name) == list(table.columns)
        assert list(part.nulls) == [int(table[c].isna().sum()) for c in table.columns]
        assert list(part.default_rows) == [0 if pd.isna(d) else int((table[c].astype(str).str.removesuffix(".0") == d).sum())
                                           for c, d in zip(part.column_name, part.default_value)]


def test_comparison_lists_what_turns_old_into_new(spark):
    kind = "id int, a float, b string"
    old = spark.createDataFrame([(1, 0.0, "x"), (2, None, None), (3, 1.0, "y"), (4, float("nan"), "n")], kind)
    new = spark.createDataFrame([(1, -0.0, "x"), (2, 2.0, ""), (5, 1.0, None), (4, float("nan"), "N")], kind)
    found = {r.id: (r.difference, r.changed_columns) for r in compare_tables(old, new, "id").collect()}
    assert found == {2: ("changed", "a,b"), 3: ("extra", None), 4: ("changed", "b"), 5: ("missing", None)}
    assert compare_tables(old, new, "id", ignore=["a", "b"]).count() == 2
    assert compare_tables(new, new, "id").count() == 0


def test_corrected_statuses(spark, odd):
    """The listed facts are those whose status differs between two separate builds."""
    extracts, params = OrderExtracts.read(spark, odd), LoadParams()
    types = {r.id: tuple(r) for r in extracts.order_types.collect()}
    types |= {row[0]: row for row in [*lq.statuses.STANDARD_ORDER_TYPES, *lq.statuses.RENAMED_OZON_TYPES]}
    corrected = spark.createDataFrame(list(types.values()), extracts.order_types.schema)
    builds = [lq.facts.order_facts(e, params.since, params.load_ts).toPandas().set_index("id").typeId.to_dict()
              for e in (extracts, extracts.with_order_types(corrected))]
    expected = {i: (builds[0].get(i), builds[1].get(i)) for i in builds[0].keys() | builds[1].keys() if builds[0].get(i) != builds[1].get(i)}
    found = lq.correct_order_statuses(spark, odd).collect()
    assert expected and {r.id: (r.old_type_id, r.new_type_id) for r in found} == expected and len(found) == len(expected)
    assert all((r.new_name, r.new_status) == types.get(r.new_type_id, (None,) * 3)[1:3] for r in found)


def test_backfill_states_drift_and_repair(spark, odd, scratch):
    wh, extracts = Warehouse(spark, scratch), OrderExtracts.read(spark, odd)
    loads.backfill(wh, extracts, datetime(2022, 1, 1), datetime(2022, 3, 1))
    march = wh.read("dwh.order").toPandas()
    loads.backfill(wh, extracts, datetime(2022, 4, 1), datetime(2022, 5, 1))
    assert_same_rows(loads.facts_after(wh, datetime(2022, 3, 1)).toPandas(), march)
    assert len(march) < wh.read("dwh.order").count()

    old, new = wh.read("dwh.order").toPandas().set_index("id"), oq.order_fact_rows(spark, odd)
    drift = corrections.fact_drift(wh.read("dwh.order"), new).toPandas().set_index("id")
    changed = new.toPandas().set_index("id")
    turned = old.drop(drift.index[drift.difference == "extra"])
    update = changed.loc[drift.index[drift.difference != "extra"]]
    turned = pd.concat([turned.drop(update.index, errors="ignore"), update])
    assert_same_rows(turned.reset_index().drop(columns="updateDate"), changed.reset_index().drop(columns="updateDate"))

    for _ in range(2):
        corrections.repair_facts(wh["dwh.order"], new)
        fixed = wh.read("dwh.order").toPandas().set_index("id")
        kept = old.index.difference(drift.index)
        assert (fixed.updateDate[kept] == old.updateDate[kept]).all() and len(kept)
        assert_same_rows(fixed.reset_index().drop(columns="updateDate"), changed.reset_index().drop(columns="updateDate"))


def test_erased_customers_leave_every_stored_file(spark, odd, scratch):
    wh, extracts, keep, params = Warehouse(spark, scratch), OrderExtracts.read(spark, odd), datetime(2022, 1, 1), LoadParams()
    loads.order_load(wh, extracts, params)
    before = {name: wh.read(f"stg.{name}").toPandas() for name in ("wb_order", "ozon_order")}
    gone = {}
    for name, rows in before.items():
        last = rows[rows.customerId != -1].groupby("customerId").fromD.max()
        gone[name] = set(last.index[last < keep])
    for _ in range(2):
        corrections.erase_customers(wh, extracts.order_types, keep, params)
        for name, rows in before.items():
            expected = rows.assign(customerId=rows.customerId.where(~rows.customerId.isin(gone[name]), -1))
            assert_same_rows(wh.read(f"stg.{name}").toPandas(), expected)
            stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/stg/{name}")
            assert gone[name] and not stored.where(F.col("customerId").isin(gone[name]) | F.col("_version.customerId").isin(gone[name])).count()
    expected = lq.facts.staged_facts(wh.read, extracts.order_types, params.load_ts)
    _same(wh.read("dwh.order"), expected)


def test_mart_refresh_equals_a_rebuild(spark, odd, scratch):
    wh = Warehouse(spark, scratch)
    loads.warehouse_run(wh, OrderExtracts.read(spark, odd), CatalogFeeds.read(spark, odd), LoadParams(), report=False)

    def rebuilt():
        return mart.wide_facts(wh.read("dwh.order"), wh.read("dwh.type_order"), wh.read("dwh.marking"))

    _same(mart.refresh(wh, "first"), rebuilt())
    assert wh.read("dwh.sales_mart").count() == wh.read("dwh.order").count()
    loads.correct_statuses(wh, spark.createDataFrame([(16, "returned", "returned", "OZON")], S.ORDER_TYPES), LoadParams())
    late = wh.read("dwh.order").orderBy("id").limit(3).withColumn("count", F.lit(99)).withColumn(
        "updateDate", F.lit(datetime(2026, 1, 1)).cast("timestamp_ntz"))
    wh["dwh.order"].upsert(late, "late")
    _same(mart.refresh(wh, "second"), rebuilt())
    written = wh["dwh.sales_mart"].read_segment("second").toPandas()
    assert len(written) < wh.read("dwh.order").count() and set(written.typeId[written["count"] != 99]) == {16}
    _same(mart.refresh(wh, "third"), rebuilt())
