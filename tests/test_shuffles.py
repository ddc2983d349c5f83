"""Large writes move each row between machines no more often than they need."""

import os
import re
from dataclasses import replace
from datetime import datetime, timedelta
from glob import glob

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from tallyhouse.params import LoadParams
from tallyhouse.plans import corrections, facts, loads
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import OrderExtracts
from tests.frames import assert_same_rows


@pytest.fixture()
def written(spark, monkeypatch):
    """The plans of the Parquet writes of a test by their paths, with joins as for large tables."""
    plans, write, limit = {}, DataFrameWriter.parquet, spark.conf.get("spark.sql.autoBroadcastJoinThreshold")

    def noted(self, path, *args, **kwargs):
        plans[path] = self._df._jdf.queryExecution().executedPlan().toString()
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield plans
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def _plan(plans, part):
    return next(plan for path, plan in plans.items() if part in path)


def test_rows_go_to_the_monthly_runs_in_one_shuffle(spark, odd, scratch, written):
    months = loads.month_starts(datetime(2022, 1, 1), datetime(2022, 3, 1))
    loads._states_of_runs(Warehouse(spark, scratch), OrderExtracts.read(spark, odd), months, timedelta(days=1))
    # One for the extract's rows and one for the list of postings.
    assert _plan(written, "/wb_order").count(" Exchange ") == 2
    assert "REBALANCE" not in "".join(written.values())


def test_facts_are_published_and_compacted_without_a_second_shuffle(spark, odd, scratch, written):
    wh = Warehouse(spark, scratch)
    loads.order_load(wh, OrderExtracts.read(spark, odd), LoadParams())
    assert "rangepartitioning" not in _plan(written, "/dwh/order/segments")
    wh["dwh.order"].upsert(wh.read("dwh.order").limit(5), "again")
    count = wh.read("dwh.order").count()
    written.clear()
    wh["dwh.order"].compact()
    assert _plan(written, "/dwh/order/compacted").count("Exchange ") == 1
    assert wh.read("dwh.order").count() == count


def test_erasure_compares_stored_facts_by_id_only(spark, odd, scratch, written):
    wh, extracts, params = Warehouse(spark, scratch), OrderExtracts.read(spark, odd), LoadParams()
    loads.order_load(wh, extracts, params)
    written.clear()
    corrections.erase_customers(wh, extracts.order_types, datetime(2022, 1, 1), params)
    assert "/dwh/order" not in _plan(written, "/dwh/order/compacted")


def test_facts_are_reduced_where_their_lines_were_joined(spark, odd, scratch, written):
    """Where no two postings share their numbers; else facts of several postings meet by id, and one row of each is kept."""
    extracts, params = OrderExtracts.read(spark, odd), LoadParams()
    orders = extracts.wb_order.where("orderNumber IS NOT NULL AND postingNumber IS NOT NULL")
    orders = orders.withColumn("postingNumber", F.concat_ws("-", "postingNumber", "id"))
    # Made-up copies: each posting and line once more, under an id of its own.
    copy = {"wb_order": orders.withColumn("id", -F.col("id")),
            "wb_order_position": extracts.wb_order_position.withColumns({"id": -F.col("id"), "orderId": -F.col("orderId"), "salePrice": F.lit(1.0).cast("float")})}
    alone = replace(extracts, wb_order=orders, ozon_order=extracts.ozon_order.withColumn("postingNumber", F.concat_ws("/", "postingNumber", "id")))
    shared = replace(alone, **{name: getattr(alone, name).unionByName(rows) for name, rows in copy.items()})
    for name, state in (("alone", alone), ("shared", shared)):
        written.clear()
        wh = Warehouse(spark, f"{scratch}/{name}")
        loads.order_load(wh, state, params)
        plan = _plan(written, "/dwh/order/segments")
        # Above the first shuffle the parts are already reduced.
        assert ("Union" in plan.split("Exchange", 1)[0]) == (name == "alone")
        assert_same_rows(wh.read("dwh.order").toPandas(), facts.order_facts(state, params.since, params.load_ts).toPandas())


def test_lines_stay_in_place_when_few_postings_are_outside_the_cursor(spark, odd, scratch, written):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    loads.stage_ozon(Warehouse(spark, scratch), OrderExtracts.read(spark, odd), LoadParams())
    for name in ("ozon_order_position", "ozon_order_return"):
        assert _plan(written, f"/stg/{name}/segments").count(" Exchange ") == 1


def test_only_postings_with_returns_are_moved_to_them(spark, odd, scratch, written):
    """Their list is small enough to be sent to all postings and lines."""
    wh, extracts, params = Warehouse(spark, scratch), OrderExtracts.read(spark, odd), LoadParams()
    loads.stage_wb(wh, extracts, params)
    loads.stage_ozon(wh, extracts, params)
    size = sum(os.path.getsize(f) for f in glob(f"{scratch}/stg/ozon_order_return/segments/*/*.parquet"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size // 2)
    loads.publish_facts(wh, extracts.order_types, params)
    assert len(re.findall(r"BroadcastHashJoin .*LeftSemi", _plan(written, "/dwh/order/segments"))) == 2
