"""Write-side jobs: stored tables equal the computed results, and reruns change nothing."""

from dataclasses import replace
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from tallyhouse import schemas as S
from tallyhouse.operators.conform import conform
from tallyhouse.params import LoadParams
from tallyhouse.plans import facts, load_queries as lq, loads, order_queries as oq, statuses
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import CatalogFeeds, OrderExtracts
from tests.frames import assert_same_rows


def _same(a, b):
    assert_same_rows(a.toPandas(), b.select(*a.columns).toPandas())


def test_wb_staging_load_and_rerun(spark, sf01, scratch):
    wh = Warehouse(spark, scratch)
    ex = OrderExtracts.read(spark, sf01)
    first = {r.table_name: r for r in loads.stage_wb(wh, ex, LoadParams())}
    _same(wh.read("stg.wb_order"), oq.stage_wb_orders(spark, sf01))
    _same(wh.read("stg.wb_order_position"), oq.stage_wb_order_positions(spark, sf01))
    expected_q = oq.staging.quarantined_postings(ex.wb_order, oq.WB).count()
    assert first["stg.wb_order"].quarantined == expected_q
    again = {r.table_name: r for r in loads.stage_wb(wh, ex, LoadParams())}
    assert again == first
    _same(wh.read("stg.wb_order"), oq.stage_wb_orders(spark, sf01))


def test_conflicting_copies_are_quarantined_one_by_one(spark, odd, scratch):
    """Raw rows that agree in id, extract time and missing column."""
    wh, raw = Warehouse(spark, scratch), OrderExtracts.read(spark, odd)
    whole = raw.wb_order.where("orderNumber is not null and fromD >= '2020-01-01' and totalPrice is not null and postingNumber is not null")
    row = whole.first().asDict() | {"orderNumber": None}
    copies = [row | {"totalPrice": row["totalPrice"] + i} for i in (0, 1, 2, 2)]
    orders = whole.unionByName(spark.createDataFrame([tuple(c[n] for n in whole.columns) for c in copies], whole.schema))
    for _ in range(2):
        report = loads.stage_wb(wh, replace(raw, wb_order=orders), LoadParams())
        assert report[0].quarantined == 3


def test_staging_in_any_split_gives_same_table(spark, odd, scratch):
    """Loading the extract in several batches, in any order, equals one load."""
    wh = Warehouse(spark, scratch)
    raw = OrderExtracts.read(spark, odd)
    # Split by extract time, so one id's versions land in several batches.
    cuts = [datetime(2019, 1, 1), datetime(2021, 6, 1), datetime(2023, 1, 1), datetime(2030, 1, 1)]
    parts = [raw.wb_order.where((F.col("extracted_at") >= lo) & (F.col("extracted_at") < hi))
             for lo, hi in zip(cuts, cuts[1:])][::-1]
    for i, part in enumerate(parts):
        batch = oq.staging.current_postings(part, oq.WB, with_version=True)
        wh["stg.wb_order"].upsert(batch, f"part{i}")
    whole = oq.staging.current_postings(raw.wb_order, oq.WB)
    _same(wh.read("stg.wb_order"), whole)


def test_empty_load_writes_nothing(spark, odd, scratch):
    wh = Warehouse(spark, scratch)
    reports = loads.stage_wb(wh, OrderExtracts.read(spark, odd), LoadParams(since=datetime(2100, 1, 1)))
    assert [(r.rows, r.quarantined) for r in reports] == [(0, 0), (0, 0)]
    assert wh["stg.wb_order"].versions().count() == 0


def test_ozon_staging_report(spark, odd):
    rep = {r.table_name: r for r in lq.load_ozon_staging(spark, odd).collect()}
    assert rep["stg.ozon_order"].rows == oq.stage_ozon_orders(spark, odd).count()
    assert rep["stg.ozon_order_return"].rows == oq.stage_ozon_order_returns(spark, odd).count()
    assert rep["stg.ozon_order_position"].quarantined == 0


def test_fact_load_equals_computed(spark, odd):
    _same(lq.order_fact_table(spark, odd), oq.order_fact_rows(spark, odd))


def test_compaction_keeps_rows(spark, odd):
    _same(lq.compact_fact_table(spark, odd), oq.order_fact_rows(spark, odd))


def test_two_loads_union(spark, odd):
    ex = OrderExtracts.read(spark, odd)
    a = facts.order_facts(ex.as_of(datetime(2024, 1, 1)), datetime(2020, 1, 1), datetime(2024, 1, 1))
    b = facts.order_facts(ex, datetime(2023, 1, 1), datetime(2025, 2, 1))
    expected = facts.reduce_fact_versions(a.unionByName(b))
    _same(lq.order_facts_two_loads(spark, odd), expected)


def test_warehouse_run_uses_seeded_statuses(spark, odd, scratch):
    wh = Warehouse(spark, scratch)
    ex, feeds = OrderExtracts.read(spark, odd), CatalogFeeds.read(spark, odd)
    reports = {r.table_name: r.rows for r in loads.warehouse_run(wh, ex, feeds, LoadParams())}
    seeded = statuses.seed(ex.order_types)
    expected = facts.order_facts(ex.with_order_types(seeded), LoadParams().since, LoadParams().load_ts)
    _same(wh.read("dwh.order"), expected)
    assert reports["dwh.type_order"] == seeded.count() == 24
    again = {r.table_name: r.rows for r in loads.warehouse_run(wh, ex, feeds, LoadParams())}
    assert again == reports


def test_seed_is_repeatable(spark, odd):
    once = statuses.seed_order_types(spark, odd)
    twice = statuses.seed(once)
    _same(twice, once)
    ids = {r.id for r in once.collect()}
    assert {-1, 14, 18} <= ids and once.count() == len(ids)


def _reduce_versions(pdf):
    """Brute-force reduction: per id the greatest (updateDate, tie columns), NULL lowest."""
    order = ["updateDate", *S.FACT_TIE_ORDER]
    best = {}
    for row in pdf.to_dict("records"):
        rank = tuple((0, 0) if pd.isna(row[c]) else (1, row[c]) for c in order)
        if row["id"] not in best or rank > best[row["id"]][0]:
            best[row["id"]] = (rank, row)
    return pd.DataFrame([r for _, r in best.values()], columns=pdf.columns)


def test_backfill_runs_share_out_the_extracts(spark, sf001, scratch):
    ex, months = OrderExtracts.read(spark, sf001), loads.month_starts(datetime(2020, 1, 1), datetime(2024, 12, 1))
    states = loads._states_of_runs(Warehouse(spark, scratch), ex, months, timedelta(days=1))
    for name, rows in states.items():
        # Together the 60 runs read about as many rows as were extracted, not that many each.
        assert 0 < rows.count() < 1.2 * getattr(ex, name).count()


def test_backfill_runs_get_one_row_of_each_posting_and_line(spark, odd, scratch):
    months = loads.month_starts(datetime(2022, 1, 1), datetime(2022, 6, 1))
    states = loads._states_of_runs(Warehouse(spark, scratch), OrderExtracts.read(spark, odd), months, timedelta(days=1))
    for rows in states.values():
        assert rows.groupBy(loads.RUN, "id").count().where("count > 1").isEmpty()


def test_line_that_left_its_posting_is_not_loaded_with_it(spark, odd, scratch):
    # Made-up rows: one line, which a later extract gives to a posting that was never extracted.
    ex, day = OrderExtracts.read(spark, odd), datetime(2024, 3, 5)
    orders = spark.createDataFrame([(1, "o1", day, day, 4.0, "delivered", "o1-1")], "id long, orderNumber string, fromD timestamp_ntz, "
                                   "extracted_at timestamp_ntz, totalPrice float, ozonStatus string, postingNumber string")
    lines = spark.createDataFrame([(7, 1, day), (7, 2, day + timedelta(days=1))], "id long, orderId long, extracted_at timestamp_ntz")
    lines = lines.selectExpr("*", "3 AS goodId", "4.0 AS totalPrice", "9.0 AS marketPrice", "1 AS count")
    state = replace(ex, wb_order=ex.wb_order.limit(0), ozon_order=conform(orders, S.OZON_ORDER_RAW),
                    ozon_order_position=conform(lines, S.ORDER_POSITION_RAW), ozon_order_return=ex.ozon_order_return.limit(0))
    month = datetime(2024, 3, 1)
    assert loads.backfill(Warehouse(spark, f"{scratch}/a"), state, month, month).isEmpty()
    kept = replace(state, ozon_order_position=state.ozon_order_position.where("orderId = 1"))
    assert loads.backfill(Warehouse(spark, f"{scratch}/b"), kept, month, month).count() == 1


def test_backfill_equals_month_by_month_reduction(spark, odd):
    ex = OrderExtracts.read(spark, odd)
    parts = []
    for m in loads.month_starts(datetime(2020, 1, 1), datetime(2024, 12, 1)):
        nxt = datetime(m.year + (m.month == 12), m.month % 12 + 1, 1)
        parts.append(facts.order_facts(ex.as_of(nxt + timedelta(days=1)), m, nxt).toPandas())
    expected = _reduce_versions(pd.concat(parts, ignore_index=True))
    actual = lq.monthly_backfill_facts(spark, odd).toPandas()
    assert_same_rows(actual, expected[list(actual.columns)])
