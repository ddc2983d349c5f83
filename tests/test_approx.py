"""Approximate queries checked against exact counts computed the slow way."""

import math

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.params import LoadParams
from tallyhouse.plans import approx, current, reports
from tallyhouse.sources.extracts import OrderExtracts


def test_distinct_customers_within_bound(spark, sf01):
    out = {(r.marketplace, r.month): (r.approx_customers, r.postings)
           for r in approx.approx_distinct_customers_by_month(spark, sf01).collect()}
    p = current.postings(OrderExtracts.read(spark, sf01), LoadParams().since).where(F.col("customerId") != -1)
    exact = p.groupBy("marketplace", reports.month_start(F.col("fromD")).alias("month")).agg(
        F.count_distinct("customerId").alias("c"), F.count(F.lit(1)).alias("n")).collect()
    assert len(exact) == len(out)
    for r in exact:
        est, postings = out[(r.marketplace, r.month)]
        assert postings == r.n
        if r.c <= 100:
            assert est == r.c
        assert abs(est - r.c) <= 0.05 * r.c


def test_heavy_goods_guarantees(spark, sf01):
    sold = current.sold_lines(OrderExtracts.read(spark, sf01), LoadParams().since).where(F.col("goodId").isNotNull())
    counts = {r.goodId: r["count"] for r in sold.groupBy("goodId").count().collect()}
    n = sum(counts.values())
    out = {r.goodId: r.est_lines for r in approx.approx_heavy_goods(spark, sf01).collect()}
    for g, c in counts.items():
        if c >= 0.01 * n:
            assert g in out
        if c < 0.005 * n:
            assert g not in out
    for g, est in out.items():
        assert abs(est - counts[g]) <= 0.001 * n
    assert 17 in out


def test_heavy_goods_with_a_long_tail(spark, monkeypatch):
    # Made-up lines: one good on a third of them, 60,000 goods on one line each, some lines without a good.
    lines = spark.range(90000).selectExpr("IF(id < 30000, 7, id) AS goodId").repartition(16)
    for rows, expected in ((lines.unionByName(lines.limit(9).selectExpr("CAST(NULL AS bigint) AS goodId")), [7]), (lines.limit(0), [])):
        monkeypatch.setattr(approx.current, "sold_lines", lambda *_, rows=rows: rows)
        monkeypatch.setattr(approx.OrderExtracts, "read", lambda *_: None)
        out = approx.approx_heavy_goods(spark, "").collect()
        assert [r.goodId for r in out] == expected
        assert all(abs(r.est_lines - 30000) <= 90 for r in out)


def test_quantiles_rank_error(spark, sf01):
    out = approx.approx_unit_price_quantiles(spark, sf01).collect()
    assert out
    sold = current.sold_lines(OrderExtracts.read(spark, sf01), LoadParams().since).where(F.col("count") > 0)
    dims = reports._marking_dim(spark, sf01, LoadParams()).select(F.col("id").alias("goodId"), "typeName")
    prices = sold.join(dims, "goodId").select("typeName", (F.col("totalPrice").cast("double") / F.col("count")).alias("u"))
    by_type = {}
    for r in prices.collect():
        by_type.setdefault(r.typeName, []).append(r.u)
    for r in out:
        vals = np.sort(np.array(by_type[r.typeName]))
        assert r.n_lines == len(vals)
        assert r.p50 <= r.p90 <= r.p99
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            below = np.sum(vals < v)
            at_or_below = np.sum(vals <= v)
            assert below <= (q + 0.01) * len(vals)
            assert at_or_below >= (q - 0.01) * len(vals)


def test_audit_sample_is_reproducible_and_sized(spark, sf01):
    a = approx.audit_sample_postings(spark, sf01)
    b = approx.audit_sample_postings(spark, sf01)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    postings = current.postings(OrderExtracts.read(spark, sf01), LoadParams().since).groupBy("marketplace").count()
    sizes = {r.marketplace: r["count"] for r in a.groupBy("marketplace").count().collect()}
    for r in postings.collect():
        n = r["count"]
        assert abs(sizes.get(r.marketplace, 0) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
