"""Reports over parsed feeds, checked against brute-force pandas versions.

The feed parse itself is checked in test_catalog.py; here its accepted
records and dimensions are taken as given and the reports are recomputed
row by row.
"""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas as S
from tallyhouse.params import LoadParams
from tallyhouse.plans import audits, catalog, current, facts, history, reports
from tallyhouse.sources.extracts import OrderExtracts, read_extract
from tests.frames import assert_same_rows

P = LoadParams()


def _rank_key(row, cols):
    return tuple((0, 0) if pd.isna(row[c]) else (1, row[c]) for c in cols)


@pytest.fixture(scope="module", params=["sf01", "odd"])
def env(request, spark):
    root = request.getfixturevalue(request.param)
    ex = OrderExtracts.read(spark, root)
    sold = current.sold_lines(ex, P.since).toPandas()
    markings = catalog.accepted_records(read_extract(spark, root, "marking_feed"), catalog.MARKINGS).toPandas()
    positions = catalog.accepted_records(read_extract(spark, root, "position_feed"), catalog.POSITIONS).toPandas()
    mdim = reports._marking_dim(spark, root, P).toPandas()
    return root, sold, markings, positions, mdim


def test_marking_at_order_time(spark, env):
    root, sold, markings, _, _ = env
    others = ["fetched_at", "weight", "typeName", "typeCode", "country", "season", "color", "createDate"]
    m = markings.rename(columns={"updateDate": "fetched_at"})
    by_good = {g: grp for g, grp in m.groupby("id")}
    rows = []
    for r in sold.itertuples(index=False):
        best = None
        grp = by_good.get(r.goodId)
        if grp is not None and not pd.isna(r.goodId):
            cand = grp[grp["lastDate"] <= r.fromD]
            for v in cand.to_dict("records"):
                k = _rank_key(v, ["lastDate", *others])
                if best is None or k > best[0]:
                    best = (k, v)
        v = best[1] if best else {}
        rows.append((r.marketplace, r.id, r.goodId, r.fromD, v.get("typeName"), v.get("color"), v.get("season"),
                     v.get("lastDate")))
    expected = pd.DataFrame(rows, columns=["marketplace", "id", "goodId", "orderDate", "typeName", "color", "season",
                                           "marking_date"])
    assert_same_rows(reports.marking_at_order_time(spark, root).toPandas(), expected)


def test_position_stock_month_end(spark, env):
    root, _, _, positions, _ = env
    p = positions.rename(columns={"updateDate": "fetched_at"})
    ends = pd.date_range("2020-02-01", "2025-01-01", freq="MS")
    rows = []
    for pid, grp in p.groupby("id"):
        recs = grp.to_dict("records")
        for e in ends:
            cand = [v for v in recs if v["lastDate"] < e]
            if not cand:
                continue
            best = max(cand, key=lambda v: _rank_key(v, ["lastDate", "fetched_at", "goodId", "count", "totalPrice"]))
            rows.append((pid, e, best["goodId"], best["count"], best["totalPrice"], best["lastDate"]))
    expected = pd.DataFrame(rows, columns=["id", "month_end", "goodId", "count", "totalPrice", "lastDate"])
    assert_same_rows(reports.position_stock_month_end(spark, root).toPandas(), expected)


def test_discount_and_type_revenue(spark, env):
    root, sold, _, _, mdim = env
    j = sold.merge(mdim[["id", "typeName"]].rename(columns={"id": "goodId"}), on="goodId", how="inner")
    g = j.groupby(["marketplace", "typeName"], dropna=False).agg(
        lines=("id", "size"), market_total=("marketPrice", lambda x: x.astype("float64").sum()),
        paid_total=("salePrice", lambda x: x.astype("float64").sum())).reset_index()
    g["discount"] = np.where(g["market_total"] != 0, 1 - g["paid_total"] / g["market_total"], np.nan)
    assert_same_rows(reports.discount_depth_by_type(spark, root).toPandas(), g)

    lj = sold.merge(mdim[["id", "typeName"]].rename(columns={"id": "goodId"}), on="goodId", how="left")
    lj["month"] = lj["fromD"].dt.to_period("M").dt.to_timestamp().dt.date
    t = lj.groupby(["month", "typeName"], dropna=False).agg(
        gross=("totalPrice", lambda x: x.astype("float64").sum()), units=("count", "sum"),
        goods=("goodId", lambda x: x.dropna().nunique())).reset_index()
    assert_same_rows(reports.revenue_by_product_type_month(spark, root).toPandas(), t)


def test_stock_cover_and_unmarked_goods(spark, env):
    root, sold, _, positions, mdim = env
    pdim = catalog.publish_dimension(
        catalog.stage_records(read_extract(spark, root, "position_feed"), catalog.POSITIONS), P.since, P.load_ts
    ).toPandas()
    stock = pdim[pdim["goodId"].notna()]
    s = stock.groupby("goodId").agg(positions=("id", "size"), stock_units=("count", "sum"),
                                    stock_value=("totalPrice", lambda x: x.astype("float64").sum(min_count=1))).reset_index()
    recent = sold[(sold["fromD"] >= datetime(2024, 10, 3)) & (sold["fromD"] < datetime(2025, 1, 1))]
    su = recent.groupby("goodId")["count"].sum().rename("sold_units_90d").reset_index()
    s = s.merge(su, on="goodId", how="left")
    s["sold_units_90d"] = s["sold_units_90d"].fillna(0).astype("int64")
    s["days_cover"] = np.where(s["sold_units_90d"] != 0, s["stock_units"] * 90 / s["sold_units_90d"].replace(0, 1), np.nan)
    assert_same_rows(reports.stock_cover_by_good(spark, root).toPandas(), s)

    lines = current.staged_lines(OrderExtracts.read(spark, root), P.since).toPandas()
    posts = current.postings(OrderExtracts.read(spark, root), P.since).toPandas()
    lines = lines[(lines["totalPrice"] > 0) & lines["goodId"].notna()]
    lines = lines[~lines["goodId"].isin(set(mdim["id"]))]
    lines = lines.merge(posts[["marketplace", "id", "fromD"]].rename(columns={"id": "orderId"}),
                        on=["marketplace", "orderId"], how="left")
    u = lines.groupby("goodId").agg(lines=("id", "size"), units=("count", "sum"), first_order=("fromD", "min")).reset_index()
    assert_same_rows(audits.goods_without_marking(spark, root).toPandas(), u)


def test_marking_change_history(spark, env):
    root, _, markings, _, _ = env
    attrs = history.MARKING_ATTRIBUTES
    m = markings.rename(columns={"updateDate": "fetched_at"})
    rows = []
    for gid, grp in m.groupby("id"):
        per_time = {}
        for v in grp.to_dict("records"):
            k = _rank_key(v, [c for c in S.STG_MARKING if c not in ("id", "updateDate")])
            if v["fetched_at"] not in per_time or k > per_time[v["fetched_at"]][0]:
                per_time[v["fetched_at"]] = (k, v)
        kept = []
        for t in sorted(per_time):
            v = per_time[t][1]
            same = kept and all((pd.isna(v[c]) and pd.isna(kept[-1][c])) or v[c] == kept[-1][c] for c in attrs)
            if not same:
                kept.append(v)
        for i, v in enumerate(kept):
            nxt = kept[i + 1]["fetched_at"] if i + 1 < len(kept) else None
            rows.append((gid, v["fetched_at"], nxt, *[v[c] for c in attrs]))
    expected = pd.DataFrame(rows, columns=["id", "valid_from", "valid_to", *attrs])
    assert_same_rows(history.marking_change_history(spark, root).toPandas(), expected)


def test_fact_key_collisions(spark, env):
    root = env[0]
    staged = facts.StagedOrders(OrderExtracts.read(spark, root), P.since)
    wb = facts.wb_facts_candidates(staged, P.load_ts).toPandas().assign(mp="WB")
    oz = facts.ozon_facts_candidates(staged, P.load_ts).toPandas().assign(mp="OZON")
    rows = pd.concat([wb, oz]).drop_duplicates()
    out = []
    for fid, grp in rows.groupby("id"):
        distinct = grp.drop(columns="mp").drop_duplicates()
        if len(distinct) < 2:
            continue
        kept = max(distinct.to_dict("records"), key=lambda v: _rank_key(v, S.FACT_TIE_ORDER))
        out.append((fid, len(distinct), grp["mp"].nunique(), kept["orderNumber"], kept["postingNumber"], kept["positionId"]))
    expected = pd.DataFrame(out, columns=["id", "candidates", "marketplaces", "orderNumber", "postingNumber", "positionId"])
    assert_same_rows(audits.fact_key_collisions(spark, root).toPandas(), expected)
