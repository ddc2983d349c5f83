"""Catalogue feed parsing against a brute-force Python parser."""

from __future__ import annotations

import json
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas as S
from tallyhouse.functions.payloads import parse_strict
from tallyhouse.plans import catalog


def _ts(text):
    if not isinstance(text, str):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def fill(v):
    return "-1" if v is None else v


def _brute(rows, feed):
    """Reference parse of (response_id, fetched_at, http_status, body) rows."""
    audit, rejected, accepted = [], [], []
    for rid, fetched, status, body in rows:
        try:
            doc = json.loads(body)
            kind = "array" if isinstance(doc, list) else "object" if isinstance(doc, dict) else "other"
        except ValueError:
            kind, doc = "invalid", None
        bad = 0
        if kind == "array":
            for i, el in enumerate(doc, 1):
                reason = None
                if not isinstance(el, dict):
                    reason = "not_object"
                elif feed == "marking":
                    if el.get("typeName") is None or el.get("typeCode") is None:
                        reason = "missing_required"
                    elif _ts(el.get("createdDate")) is None or _ts(el.get("updatedDate")) is None:
                        reason = "bad_date"
                else:
                    if el.get("id") is None or el.get("count") is None:
                        reason = "missing_required"
                    elif _ts(el.get("lastDate")) is None:
                        reason = "bad_date"
                if reason:
                    bad += 1
                    rid_el = el.get("id") if isinstance(el, dict) and type(el.get("id")) is int else None
                    rejected.append((feed, rid, i, rid_el, reason))
                elif feed == "marking":
                    accepted.append((el["id"], el.get("weight"), el["typeName"], el["typeCode"],
                                     fill(el.get("country")), fill(el.get("season")), fill(el.get("color")),
                                     _ts(el["createdDate"]), _ts(el["updatedDate"]), fetched))
                else:
                    accepted.append((el["id"], el.get("goodId"), el["count"], el.get("totalPrice"),
                                     _ts(el["lastDate"]), fetched))
        audit.append((feed, rid, fetched, status, kind, len(doc) if kind == "array" else 0, bad))
    return audit, rejected, accepted


def _latest(accepted, columns):
    """Per id the record greatest in (updateDate, other columns), NULL lowest."""
    def rank(r):
        d = dict(zip(columns, r))
        order = ["updateDate"] + [c for c in columns if c not in ("id", "updateDate")]
        return tuple((0, 0) if d[c] is None else (1, d[c]) for c in order)
    best = {}
    for r in accepted:
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    return pd.DataFrame(list(best.values()), columns=columns)


@pytest.fixture(scope="module", params=["sf01", "odd"])
def feeds(request, spark):
    root = request.getfixturevalue(request.param)
    out = {}
    for feed, table in [("marking", "marking_feed"), ("position", "position_feed")]:
        df = spark.read.parquet(f"{root}/{table}.parquet")
        rows = [tuple(r) for r in df.select("response_id", "fetched_at", "http_status", "body").collect()]
        out[feed] = _brute(rows, feed)
    return root, out


def test_edge_bodies(spark):
    # Made-up response bodies covering the payload and date rules.
    bodies = [
        (1, '[{"id":1,"goodId":100,"count":3,"totalPrice":9.5,"lastDate":"2024-1-5 1:2:3"}]'),
        (2, "[]"),
        (3, '{"error":"x"}'),
        (4, "oops"),
        (5, '[{"id":2,"goodId":1,"count":1,"totalPrice":1,"lastDate":"junk"}, null, 7]'),
        (6, ' {"data": [{"id":3}]} '),
        (7, '[{"id":4,"count":null,"lastDate":"2024-01-01 00:00:00"},{"id":5,"count":-2,"lastDate":"2024-02-30 10:00:00"}]'),
    ]
    feed = spark.createDataFrame(
        [(rid, datetime(2024, 1, 1), datetime(2024, 2, 1), 200, b) for rid, b in bodies], S.FEED_RAW
    )
    audit = {r.response_id: (r.payload, r.records, r.bad_records)
             for r in catalog.response_audit(feed, catalog.POSITIONS).collect()}
    assert audit == {1: ("array", 1, 0), 2: ("array", 0, 0), 3: ("object", 0, 0), 4: ("invalid", 0, 0),
                     5: ("array", 3, 3), 6: ("object", 0, 0), 7: ("array", 2, 2)}
    rej = sorted((r.response_id, r.element, r.record_id, r.reason)
                 for r in catalog.rejected_records(feed, catalog.POSITIONS).collect())
    assert rej == [(5, 1, 2, "bad_date"), (5, 2, None, "not_object"), (5, 3, None, "not_object"),
                   (7, 1, 4, "missing_required"), (7, 2, 5, "bad_date")]
    staged = catalog.stage_records(feed, catalog.POSITIONS).collect()
    assert [(r.id, r["count"], r.lastDate) for r in staged] == [(1, 3, datetime(2024, 1, 5, 1, 2, 3))]


def test_only_whole_json_values_count_as_valid(spark):
    # Made-up bodies: one JSON value each, then texts that only begin with one.
    good = ["[1]", ' [1, {"a": 2}] ', '{"a": [1]}', "3"]
    bad = ["[1] junk", "[1][2]", "[1]],[2", '[1],"b":2', '{"a": 1}}', "[1", ""]
    rows = spark.createDataFrame([(b,) for b in good + bad], "body string")
    assert [r[0] for r in rows.select(parse_strict(F.col("body")).isNotNull()).collect()] == [True] * 4 + [False] * 7


def test_records_of_a_body_above_the_variant_size_limit_are_read(spark, scratch):
    # Made-up markings of 1 MB each, 150 MB in one response; then the same text cut short and with a second array after it.
    record = ('{"id": %d, "typeName": "t", "typeCode": "c", "createdDate": "2024-01-01 00:00:00", '
              '"updatedDate": "2024-01-01 00:00:00", "color": "').split("%d")
    one = lambda i: F.concat(F.lit(record[0]), i.cast("string"), F.lit(record[1]), F.repeat(F.lit("x"), 1 << 20), F.lit('"}'))
    text = F.concat(F.lit("["), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(150) + F.col("id") * 0), one), ","))
    ends = F.element_at(F.array(F.lit("]"), F.lit(""), F.lit("],[1]")), F.col("id").cast("int"))
    spark.range(1, 4, 1, 1).select(F.col("id").alias("response_id"), F.current_timestamp().alias("fetched_at"),
                                   F.lit(200).alias("http_status"), F.concat(text, ends).alias("body")).write.parquet(f"{scratch}/feed")
    feed = spark.read.parquet(f"{scratch}/feed")
    audit = {r.response_id: (r.payload, r.records, r.bad_records) for r in catalog.response_audit(feed, catalog.MARKINGS).collect()}
    assert audit == {1: ("array", 150, 0), 2: ("invalid", 0, 0), 3: ("invalid", 0, 0)}
    staged = catalog.accepted_records(feed, catalog.MARKINGS).select("id", F.length("color").alias("n")).collect()
    assert sorted(staged) == [(i, 1 << 20) for i in range(1, 151)]


def test_a_repeated_key_costs_no_record(spark):
    """The last value of a repeated key counts, and all other records of the body stay."""
    records = ['{"id": 1, "count": 2, "count": 3, "lastDate": "2024-01-05 01:02:03"}', '{"id": 2, "count": 4, "lastDate": "2024-01-05 01:02:03"}']
    feed = spark.createDataFrame([(1, None, datetime(2024, 2, 1), 200, f"[{', '.join(records)}]")], S.FEED_RAW)
    assert catalog.response_audit(feed, catalog.POSITIONS).first().payload == "array"
    assert {(r.id, r["count"]) for r in catalog.stage_records(feed, catalog.POSITIONS).collect()} == {(1, 3), (2, 4)}
