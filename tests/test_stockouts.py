"""Stockouts against a replay of every good's stock, one moment at a time."""

from collections import defaultdict

from tallyhouse.params import LoadParams
from tallyhouse.plans import catalog, current, reports
from tallyhouse.sources.extracts import OrderExtracts, read_extract


def _replayed(records, sold):
    versions = {}
    for r in records:  # of versions with one lastDate, the greatest counts
        rank = (r.updateDate, r.goodId is not None, r.goodId or 0, r["count"], r.totalPrice is not None, r.totalPrice or 0)
        best = versions.get((r.id, r.lastDate))
        if best is None or rank > best[0]:
            versions[r.id, r.lastDate] = (rank, r.goodId, r["count"])
    moments = defaultdict(list)
    for (position, at), (_, good, count) in versions.items():
        moments[at].append((position, good, count))
    held, out_since, seen, found = {}, {}, set(), []
    for at in sorted(moments):
        goods = set()
        for position, good, count in moments[at]:
            goods |= {good, held.get(position, (None, 0))[0]} - {None}
            held[position] = (good, count)
        seen |= goods
        for good in goods:
            stock = sum(c for g, c in held.values() if g == good)
            if stock <= 0:
                out_since.setdefault(good, at)
            elif good in out_since:
                found.append((good, out_since.pop(good), at))
    found += [(good, start, None) for good, start in out_since.items()]
    units = defaultdict(list)
    for r in sold:
        units[r.goodId].append((r.fromD, r["count"]))
    return {(g, a, b, sum(n for t, n in units[g] if t >= a and (b is None or t < b))) for g, a, b in found}


def test_matches_a_replay(spark, odd, sf001):
    for root in (odd, sf001):
        records = catalog.accepted_records(read_extract(spark, root, "position_feed"), catalog.POSITIONS).collect()
        sold = current.sold_lines(OrderExtracts.read(spark, root), LoadParams().since).select("goodId", "fromD", "count").collect()
        found = [tuple(r) for r in reports.good_stockouts(spark, root).collect()]
        assert len(found) == len(set(found)) > 0
        assert set(found) == _replayed(records, sold)
