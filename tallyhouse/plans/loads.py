"""Write-side jobs: staging loads, fact and dimension publishing, whole runs.

Every job writes one segment per table named after its load parameters.  Segments
add up and the latest version of a key wins, so rerunning a load (for example after
a failure mid-way) gives the same tables.  A batch with no rows changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import instant
from tallyhouse.params import LoadParams
from tallyhouse.plans import catalog, facts, staging, statuses
from tallyhouse.plans.marketplaces import OZON, WB, Marketplace
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.extracts import CatalogFeeds, OrderExtracts
from tallyhouse.sources.jdbc import bind
from tallyhouse.sources.store import CODEC, SEGMENT


RUN = "run"  # month of a backfill's run


@dataclass(frozen=True)
class TableReport:
    table_name: str
    rows: int
    quarantined: int = 0
    bad_bodies: int = 0
    bad_records: int = 0


def _quarantine_count(wh: Warehouse, segment: str) -> int:
    return wh.order_quarantine.read().where(F.col(SEGMENT) == segment).count()


def load_postings(wh: Warehouse, extracts: OrderExtracts, market: Marketplace, params: LoadParams) -> bool:
    """Upsert a marketplace's postings and list the versions that lack a required column; False if no posting passes."""
    raw = getattr(extracts, market.orders)
    postings = staging.stage_postings(raw, market, params.since, with_version=True)
    if not wh[f"stg.{market.orders}"].upsert(postings, params.batch_name, once=True):
        return False
    wh.order_quarantine.append(staging.quarantined_postings(raw, market, with_row=True), f"{market.name.lower()}-{params.batch_name}")
    return True


def _outside(wh: Warehouse, extracts: OrderExtracts, market: Marketplace, params: LoadParams, children: Sequence[str]) -> DataFrame:
    """The postings of ``children`` that the cursor leaves out. Stored first, so that Spark knows how few they are."""
    path = f"{wh.root}/_outside/{uuid.uuid4().hex}"
    found = staging.postings_outside([getattr(extracts, name) for name in children], getattr(extracts, market.orders), params.since)
    found.write.option("compression", CODEC).parquet(path)
    return wh.spark.read.schema(found.schema).parquet(path)


def load_lines(wh: Warehouse, extracts: OrderExtracts, market: Marketplace, params: LoadParams, outside: DataFrame | None = None) -> None:
    """Upsert the lines of a marketplace's postings inside the cursor."""
    outside = outside or _outside(wh, extracts, market, params, [market.lines])
    rows = staging.stage_lines(getattr(extracts, market.lines), getattr(extracts, market.orders), params.since, with_version=True, outside=outside)
    wh[f"stg.{market.lines}"].upsert(rows, params.batch_name, once=True)


def load_returns(wh: Warehouse, extracts: OrderExtracts, params: LoadParams, outside: DataFrame | None = None) -> None:
    """Upsert the returns of Ozon postings inside the cursor."""
    outside = outside or _outside(wh, extracts, OZON, params, ["ozon_order_return"])
    rows = staging.stage_returns(extracts.ozon_order_return, extracts.ozon_order, params.since, with_version=True, outside=outside)
    wh["stg.ozon_order_return"].upsert(rows, params.batch_name, once=True)


def _order_reports(wh: Warehouse, names: list[str], quarantined: int = 0) -> list[TableReport]:
    return [TableReport(n, wh.row_count(n), 0 if i else quarantined) for i, n in enumerate(names)]


def stage_wb(wh: Warehouse, extracts: OrderExtracts, params: LoadParams, report: bool = True) -> list[TableReport]:
    """Upsert stg.wb_order and stg.wb_order_position; nothing is written if no posting passes.

    With ``report`` the tables are read back for their row counts.
    """
    names = ["stg.wb_order", "stg.wb_order_position"]
    if not load_postings(wh, extracts, WB, params):
        return _order_reports(wh, names)
    load_lines(wh, extracts, WB, params)
    return _order_reports(wh, names, _quarantine_count(wh, f"wb-{params.batch_name}")) if report else []


def stage_ozon(wh: Warehouse, extracts: OrderExtracts, params: LoadParams, report: bool = True) -> list[TableReport]:
    """Upsert the three Ozon staging tables; nothing is written if no posting passes."""
    names = ["stg.ozon_order", "stg.ozon_order_position", "stg.ozon_order_return"]
    if not load_postings(wh, extracts, OZON, params):
        return _order_reports(wh, names)
    outside = _outside(wh, extracts, OZON, params, [OZON.lines, "ozon_order_return"])
    load_lines(wh, extracts, OZON, params, outside)
    load_returns(wh, extracts, params, outside)
    return _order_reports(wh, names, _quarantine_count(wh, f"ozon-{params.batch_name}")) if report else []


def stage_sources(wh: Warehouse, tables: dict[str, DataFrame], params: LoadParams) -> DataFrame:
    """Load the five order staging tables from the marketplaces' own tables and sum up what each now holds.

    ``tables`` has one row per id and goes by the names of the extracts, as ``jdbc.read_sources`` returns it.
    Of postings only those inside the cursor are used, and of lines and returns only theirs.
    """
    bound = {name: bind(table, name, params.load_ts) for name, table in tables.items()}
    for name in ("wb_order", "ozon_order"):
        bound[name] = bound[name].where(F.col("fromD") >= instant(params.since))
    extracts = OrderExtracts(**bound, order_types=wh.read("dwh.type_order"))
    stage_wb(wh, extracts, params, report=False)
    stage_ozon(wh, extracts, params, report=False)

    def total(rows: DataFrame, column: str, kind: str) -> Column:
        found = F.coalesce(F.sum(F.col(column).cast(kind)), F.lit(0)) if column in rows.columns else F.lit(None)
        return found.cast(kind)

    parts = []
    for name in bound:
        rows = wh.read(f"stg.{name}")
        bad = _quarantine_count(wh, f"{name.removesuffix('_order')}-{params.batch_name}") if name.endswith("_order") else 0
        parts.append(rows.agg(
            F.lit(f"stg.{name}").alias("table_name"), F.count("*").alias("rows"), F.lit(bad).cast("bigint").alias("quarantined"),
            total(rows, "count", "bigint").alias("units"),
            total(rows, "totalPrice" if "totalPrice" in rows.columns else "marketPrice", "double").alias("value"),
            total(rows, "salePrice", "double").alias("paid")))
    return reduce(DataFrame.unionByName, parts)


def load_feed(wh: Warehouse, feed: DataFrame, spec: catalog.FeedSpec, params: LoadParams) -> None:
    """Parse one feed: list its bad bodies and records, and upsert the accepted records."""
    segment = f"{spec.name}-{params.batch_name}"
    wh.feed_body_quarantine.append(catalog.invalid_bodies(feed, spec), segment)
    wh.feed_record_quarantine.append(catalog.rejected_records(feed, spec), segment)
    wh[f"stg.{spec.name}"].upsert(catalog.stage_records(feed, spec), params.batch_name, once=True)


def stage_catalog(wh: Warehouse, feeds: CatalogFeeds, params: LoadParams) -> list[TableReport]:
    """Parse both feeds, quarantine bad bodies and records, upsert stg.marking and stg.position.

    The feeds are independent: a feed without valid records leaves its table
    unwritten while the other is still loaded.
    """
    out = []
    for spec, feed in [(catalog.MARKINGS, feeds.marking_feed), (catalog.POSITIONS, feeds.position_feed)]:
        load_feed(wh, feed, spec, params)
        loaded = F.col(SEGMENT) == f"{spec.name}-{params.batch_name}"
        out.append(TableReport(f"stg.{spec.name}", wh.row_count(f"stg.{spec.name}"),
                               bad_bodies=wh.feed_body_quarantine.read().where(loaded).count(),
                               bad_records=wh.feed_record_quarantine.read().where(loaded).count()))
    return out


def load_dimension(wh: Warehouse, name: str, params: LoadParams) -> None:
    """Copy the staged rows of ``name`` ('marking' or 'position') changed since the cursor into its dimension."""
    changed = catalog.publish_dimension(wh.read(f"stg.{name}"), params.since, params.load_ts)
    wh[f"dwh.{name}"].upsert(changed, params.batch_name, once=True)


def publish_dimensions(wh: Warehouse, params: LoadParams) -> list[TableReport]:
    """Copy staged markings, then positions, changed since the cursor into the dimensions."""
    out = []
    for name in ("marking", "position"):
        load_dimension(wh, name, params)
        out.append(TableReport(f"dwh.{name}", wh.row_count(f"dwh.{name}")))
    return out


def seed_statuses(wh: Warehouse, order_types: DataFrame, params: LoadParams) -> list[TableReport]:
    """Write the status table: the given rows plus standard rows with absent ids."""
    current = wh.read("dwh.type_order")
    base = order_types.join(current.select("id"), "id", "left_anti").unionByName(current)
    return correct_statuses(wh, statuses.seed(base).join(current.select("id"), "id", "left_anti"), params)


def correct_statuses(wh: Warehouse, rows: DataFrame, params: LoadParams) -> list[TableReport]:
    """Load rows of the status table over those of earlier loads with the same ids, whatever their load times."""
    wh["dwh.type_order"].upsert(rows, params.batch_name)
    return [TableReport("dwh.type_order", wh.row_count("dwh.type_order"))]


def batch_facts(wh: Warehouse, order_types: DataFrame, params: LoadParams) -> DataFrame:
    """Facts of one load, computed from the staging rows this load wrote."""
    return facts.staged_facts(lambda name: wh[name].read_segment(params.batch_name), order_types, params.load_ts)


def publish_facts(wh: Warehouse, order_types: DataFrame, params: LoadParams, report: bool = True) -> list[TableReport]:
    # The reduction leaves the facts in large parts, which are written as they are.
    wh["dwh.order"].upsert(batch_facts(wh, order_types, params), params.batch_name, cluster=False, once=True)
    return [TableReport("dwh.order", wh.row_count("dwh.order"))] if report else []


def order_load(wh: Warehouse, extracts: OrderExtracts, params: LoadParams) -> None:
    """Stage both marketplaces, then upsert the facts of this load."""
    stage_wb(wh, extracts, params, report=False)
    stage_ozon(wh, extracts, params, report=False)
    publish_facts(wh, extracts.order_types, params, report=False)


def warehouse_run(
    wh: Warehouse, extracts: OrderExtracts, feeds: CatalogFeeds, params: LoadParams, report: bool = True
) -> list[TableReport]:
    """Seed statuses, stage all sources, then facts and dimensions, in that order.

    Finished steps are logged; a stopped run with the same parameters
    resumes from the first unfinished step.  After a finished run, the next one starts
    over and loads what has landed since; without new rows it changes no table.
    """
    run = wh.open_run(params.batch_name)
    done = wh.finished_steps(run)
    steps = [
        ("seed", lambda: seed_statuses(wh, extracts.order_types, params)),
        ("stage_wb", lambda: stage_wb(wh, extracts, params, report=False)),
        ("stage_ozon", lambda: stage_ozon(wh, extracts, params, report=False)),
        ("stage_catalog", lambda: stage_catalog(wh, feeds, params)),
        ("facts", lambda: publish_facts(wh, wh.read("dwh.type_order"), params, report=False)),
        ("dimensions", lambda: publish_dimensions(wh, params)),
    ]
    for name, step in steps:
        if name not in done:
            step()
            wh.mark_finished(run, name)
    wh.mark_finished(run, wh.END)
    names = [
        "stg.wb_order", "stg.wb_order_position", "stg.ozon_order", "stg.ozon_order_position",
        "stg.ozon_order_return", "stg.marking", "stg.position", "dwh.type_order", "dwh.order",
        "dwh.marking", "dwh.position",
    ]
    return [TableReport(n, wh.row_count(n)) for n in names] if report else []


def two_loads(wh: Warehouse, extracts: OrderExtracts, first: LoadParams, second: LoadParams,
              first_cutoff: datetime) -> DataFrame:
    """Apply a load on the source state at ``first_cutoff``, then one on the full source."""
    order_load(wh, extracts.as_of(first_cutoff), first)
    order_load(wh, extracts, second)
    return wh.read("dwh.order")


def month_starts(first: datetime, last: datetime) -> list[datetime]:
    out, m = [], datetime(first.year, first.month, 1)
    while m <= last:
        out.append(m)
        m = datetime(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return out


def backfill(wh: Warehouse, extracts: OrderExtracts, first: datetime, last: datetime,
             landing_delay: timedelta = timedelta(days=1)) -> DataFrame:
    """Catch the fact table up month by month, each run on the source state of its time.

    Run M uses cursor = first instant of M, load time = first instant of the
    next month, and sees versions extracted before load time plus
    ``landing_delay``.  The extracts are first dealt out to the runs that need them and staged there, so
    a run reads only the postings of its own cursor, one row for each.  Runs go in order and
    each upserts its own segment, so a failed month can be rerun alone.
    """
    months = month_starts(first, last)
    states = _states_of_runs(wh, extracts, months, landing_delay)
    for m in months:
        params = month_params(m)
        state = {f"stg.{name}": rows.where(F.col(RUN) == F.lit(m.date())).drop(RUN) for name, rows in states.items()}
        # A run's facts are mostly postings of its own month: written as is,
        # each task writes few month folders.
        wh["dwh.order"].upsert(facts.staged_facts(state.__getitem__, extracts.order_types, params.load_ts), params.batch_name,
                               cluster=False, once=True)
    return wh.read("dwh.order")


def _states_of_runs(wh: Warehouse, extracts: OrderExtracts, months: list[datetime], landing_delay: timedelta) -> dict[str, DataFrame]:
    """The staged rows that each monthly run uses, stored in a folder per run.

    A run uses postings that have a version ordered at or after its cursor, with their lines and returns, all as
    extracted before its cutoff; rows of other postings cannot reach its facts. Most postings are extracted soon after they were ordered and so belong to one run.
    """
    runs = wh.spark.createDataFrame([(m.date(),) for m in months], f"{RUN} date")
    before = F.col("extracted_at") < F.add_months(RUN, 1).cast("timestamp_ntz") + F.lit(landing_delay)
    in_cursor = F.col("fromD") >= F.col(RUN).cast("timestamp_ntz")
    folder, states = f"{wh.root}/_run_states/{uuid.uuid4().hex}", {}
    for market in (WB, OZON):
        # One row per posting or line, so that its versions are joined where this list was made, and reduced there too.
        postings = getattr(extracts, market.orders).join(F.broadcast(runs), in_cursor & before).groupBy(F.col("id").alias("owned")).agg(
            F.collect_set(RUN).alias("runs"))
        for name in (market.orders, market.lines, *(["ozon_order_return"] if market is OZON else [])):
            rows, found = getattr(extracts, name), postings
            if name != market.orders:
                # Also the versions under which a line or return belonged to another posting: the latest one counts.
                found = rows.select("id", "orderId", "extracted_at").join(postings, F.col("orderId") == F.col("owned")).select(
                    "id", "extracted_at", F.explode("runs").alias(RUN)).where(before).groupBy(F.col("id").alias("owned")).agg(
                    F.collect_set(RUN).alias("runs"))
            dealt = rows.join(found, F.col("id") == F.col("owned")).select(*rows.columns, F.explode("runs").alias(RUN)).where(before)
            if name == market.orders:
                staged = staging.current_postings(dealt, market, within=[RUN]).where(in_cursor)
            else:
                staged = (staging.current_lines if name == market.lines else staging.current_returns)(dealt, within=[RUN])
            # Each task writes its rows to the folders of their runs; gathering a run's rows first would move them all once more.
            staged.write.partitionBy(RUN).option("compression", CODEC).parquet(f"{folder}/{name}")
            states[name] = wh.spark.read.schema(staged.schema).parquet(f"{folder}/{name}")
    return states


def month_params(month: datetime) -> LoadParams:
    """Cursor and load time of the backfill's run for a month."""
    return LoadParams(since=month, load_ts=datetime(month.year + (month.month == 12), month.month % 12 + 1, 1))


def facts_after(wh: Warehouse, month: datetime) -> DataFrame:
    """The fact table as the backfill's run for ``month`` left it, whatever was loaded since."""
    return wh["dwh.order"].read_until(month_params(month).batch_name)
