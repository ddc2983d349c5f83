"""Small operator cases built by the tests, including odd rows."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse import schemas as S
from tallyhouse.functions.keys import fact_key
from tallyhouse.functions.times import parse_feed_time
from tallyhouse.operators import conform, global_rank, insert_if_absent, latest_per_key


def test_fact_key_known_value_and_null_part(spark):
    df = spark.createDataFrame([("W1", "P1", 100), ("W1", "P1", None), ("W1", None, 100)], "a string, b string, c bigint")
    keys = [r.k for r in df.select(fact_key("a", "b", "c").alias("k")).collect()]
    assert str(keys[0]) == "15692150488193552907"
    assert len(set(keys)) == 3


def test_latest_per_key_null_lowest_and_ties(spark):
    rows = [(1, datetime(2024, 1, 1), None), (1, datetime(2024, 1, 1), "b"), (1, datetime(2023, 1, 1), "z"),
            (2, datetime(2024, 1, 1), None), (2, datetime(2024, 1, 1), None)]
    df = spark.createDataFrame(rows, "id long, v timestamp_ntz, s string")
    out = {r.id: (r.v, r.s) for r in latest_per_key(df, ["id"], ["v"]).collect()}
    assert out == {1: (datetime(2024, 1, 1), "b"), 2: (datetime(2024, 1, 1), None)}


def test_insert_if_absent_is_repeatable(spark):
    existing = spark.createDataFrame([(1, "x")], "id long, v string")
    new = spark.createDataFrame([(1, "seed"), (2, "seed")], "id long, v string")
    once = insert_if_absent(existing, new, ["id"])
    twice = insert_if_absent(once, new, ["id"])
    assert sorted(map(tuple, twice.collect())) == [(1, "x"), (2, "seed")]


def test_conform_defaults_casts_and_required(spark):
    df = spark.createDataFrame([(1, "2.5"), (2, None)], "id int, totalPrice string")
    schema = S.table_schema(["id", "totalPrice", "country"])
    out = conform(df, schema, defaults={"country": "-1"}, required=["id"]).collect()
    assert [(r.id, r.totalPrice, r.country) for r in out] == [(1, 2.5, "-1"), (2, None, "-1")]
    bad = spark.createDataFrame([(None, "1")], "id int, totalPrice string")
    with pytest.raises(PySparkException):
        conform(bad, schema, required=["id"]).collect()


def test_global_rank_matches_window_rank(spark):
    rows = [("A" if i % 3 else "B", i % 7, i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v long, k long")
    ranked = global_rank(df, ["g"], [F.col("v").desc(), F.col("k").asc()], "r", partitions=6).toPandas()
    for _, grp in ranked.groupby("g"):
        expect = grp.sort_values(["v", "k"], ascending=[False, True])["r"].tolist()
        assert expect == list(range(1, len(grp) + 1))


def test_feed_time_rules(spark):
    # Made-up date texts, valid and broken.
    texts = ["2024-1-5 1:2:3", "2024-02-29 10:00:00", "2023-02-29 10:00:00", "2024-06-11T01:21:04", "", "junk", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_feed_time(F.col("t")).alias("p")).collect()]
    assert got == [datetime(2024, 1, 5, 1, 2, 3), datetime(2024, 2, 29, 10), None, None, None, None, None]
