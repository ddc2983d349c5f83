"""The JDBC readers push the cursor and the parent join into the source SQL."""

from datetime import datetime
from unittest.mock import Mock

from tallyhouse import schemas as S
from tallyhouse.params import LoadParams
from tallyhouse.plans import loads
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources import jdbc


def test_orders_query_pushes_cursor():
    src = jdbc.JdbcSource("jdbc:mysql://db/wb")
    q = jdbc.orders_query(src, jdbc.WB_COLUMNS["order"], datetime(2024, 1, 1, 5, 6, 7, 123))
    assert "FROM `order` o WHERE o.`fromD` >= '2024-01-01 05:06:07'" in q
    assert q.startswith("(SELECT o.`id`, o.`orderNumber`")


def test_children_query_joins_in_source():
    src = jdbc.JdbcSource("jdbc:postgresql://db/ozon", schema="public")
    q = jdbc.children_query(src, "order_return", jdbc.OZON_COLUMNS["order_return"], datetime(2024, 1, 1))
    assert 'JOIN public."order" o ON o."id" = c."orderid"' in q
    assert '"orderid", c."count", c."returnid"' in q


def test_reads_keep_wall_clock_times_and_split_only_keys_inside_the_cursor():
    session = Mock()
    session.read.jdbc.return_value.first.return_value = (500, 900)
    wb = jdbc.JdbcSource("jdbc:mysql://db/wb", properties={"user": "reader"})
    ozon = jdbc.JdbcSource("jdbc:postgresql://db/ozon")
    since = datetime(2024, 1, 1)
    assert set(jdbc.read_sources(session, wb, ozon, since, partitions=4)) == set(S.RAW_SCHEMAS) & {
        "wb_order", "wb_order_position", "ozon_order", "ozon_order_position", "ozon_order_return"}
    calls = session.read.jdbc.call_args_list
    assert len(calls) == 10
    assert all(c.kwargs["properties"]["preferTimestampNTZ"] == "true" for c in calls)
    assert calls[0].kwargs["properties"]["user"] == "reader"
    for ends, rows in zip(calls[::2], calls[1::2]):
        assert "2024-01-01 00:00:00" in ends.args[1] and rows.args[1] in ends.args[1]
        assert (rows.kwargs["lowerBound"], rows.kwargs["upperBound"], rows.kwargs["numPartitions"]) == (500, 901, 4)


def test_bind_goes_by_name_in_any_case(spark):
    raw = spark.createDataFrame([("R1", 1, 5, 9.5, 7, 2)], "returnid string, ID int, goodid int, marketprice double, orderid int, count int")
    out = jdbc.bind(raw, "ozon_order_return", datetime(2024, 2, 1))
    assert out.schema.simpleString() == (
        "struct<id:bigint,goodId:bigint,marketPrice:float,orderId:bigint,count:int,returnId:string,"
        "extracted_at:timestamp_ntz>"
    )
    assert out.first()[:6] == (1, 5, 9.5, 7, 2, "R1")


def test_source_tables_load_into_staging(spark, scratch):
    # Made-up rows: a valid posting, one without a price, and one before the cursor, each with a line.
    new, old = datetime(2024, 1, 1), datetime(2019, 1, 1)
    times = [(1, new, 5.0), (2, new, None), (3, old, 7.0)]
    wb = spark.createDataFrame([(i, f"o{i}", t, None, p, "complete", "sold", None, f"o{i}-1") for i, t, p in times],
                               "id long, orderNumber string, fromD timestamp_ntz, toD timestamp_ntz, totalPrice float, wbStatus string,"
                               "wbOrderCustomerStatus string, customerId long, postingNumber string")
    ozon = wb.withColumnRenamed("wbStatus", "ozonStatus").drop("wbOrderCustomerStatus").where("id = 3")
    lines = spark.range(1, 4).selectExpr("id", "id AS orderId", "7L AS goodId", "4f AS totalPrice", "CAST(NULL AS float) AS salePrice",
                                         "9f AS marketPrice", "2 AS count", "'RUB' AS currencyCode")
    returns = spark.range(1, 4).selectExpr("id", "7L AS goodId", "9f AS marketPrice", "id AS orderId", "1 AS count", "'R1' AS returnId")
    tables = {"wb_order": wb, "wb_order_position": lines, "ozon_order": ozon.toDF(*map(str.lower, ozon.columns)),
              "ozon_order_position": lines.toDF(*map(str.lower, lines.columns)), "ozon_order_return": returns}
    wh = Warehouse(spark, scratch)
    for _ in range(2):  # a rerun changes nothing
        found = {r.table_name: tuple(r)[1:] for r in loads.stage_sources(wh, tables, LoadParams()).collect()}
        assert found == {
            "stg.wb_order": (1, 1, None, 5.0, None), "stg.wb_order_position": (2, 0, 4, 8.0, 8.0),
            "stg.ozon_order": (0, 0, None, 0.0, None), "stg.ozon_order_position": (0, 0, 0, 0.0, 0.0),
            "stg.ozon_order_return": (0, 0, 0, 0.0, None)}


def test_later_status_rows_win(spark, scratch):
    wh = Warehouse(spark, scratch)
    for day, name in ((1, "zeta"), (2, "alpha")):
        rows = spark.createDataFrame([(5, name, "sold", "WB")], S.ORDER_TYPES)
        loads.correct_statuses(wh, rows, LoadParams(load_ts=datetime(2024, 1, day)))
    assert [r.name for r in wh.read("dwh.type_order").collect()] == ["alpha"]
