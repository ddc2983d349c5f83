"""As-of joins: attach to each event the version valid at its time.

Versions of a key form intervals [valid_from, next valid_from).  A plain
equi-join on the key followed by a time filter pairs every event with every
version of its key, which explodes for a key on a large share of the rows.
Here each interval is split into the calendar months it overlaps and the
join is on (key, month) plus the interval test, so an event meets only the
few intervals overlapping its own month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _month(c: F.Column) -> F.Column:
    return F.trunc(F.to_date(c), "month")


def version_intervals(versions: DataFrame, key: str, time: str) -> DataFrame:
    """Intervals [time, next time) of versions already reduced to one per (key, time)."""
    w = Window.partitionBy(key).orderBy(time)
    return versions.withColumn("__valid_to", F.lead(time).over(w))


def asof_join(
    events: DataFrame,
    event_key: str,
    event_time: str,
    intervals: DataFrame,
    key: str,
    valid_from: str,
    carry: Sequence[str],
    horizon_end: F.Column | None = None,
) -> DataFrame:
    """Left join each event to the interval of its key with valid_from <= time < valid_to.

    ``intervals`` comes from ``version_intervals`` (open intervals have a
    NULL end).  Intervals are bucketed only over the months from the first to the last
    event, so an interval of centuries makes no more buckets than the events need.
    Columns in ``carry`` are taken from the matching version.
    """
    first_month, last_month = events.agg(F.min(_month(F.col(event_time))), F.max(_month(F.col(event_time)))).first()
    if last_month is None:
        return events.select("*", *[F.lit(None).alias(c) for c in carry])
    start = F.greatest(_month(F.col(valid_from)), F.lit(first_month))
    end = F.least(_month(F.col("__valid_to")), F.lit(last_month))
    buckets = intervals.where(F.col(key).isNotNull() & (start <= end)).select(
        F.col(key).alias("__k"),
        F.col(valid_from).alias("__from"),
        F.col("__valid_to").alias("__to"),
        F.explode(F.sequence(start, end, F.expr("interval 1 month"))).alias("__bucket"),
        *[F.col(c).alias(f"__v_{c}") for c in carry],
    )
    ev = events.withColumn("__bucket", _month(F.col(event_time)))
    cond = (
        (ev[event_key] == buckets["__k"])
        & (ev["__bucket"] == buckets["__bucket"])
        & (ev[event_time] >= buckets["__from"])
        & (buckets["__to"].isNull() | (ev[event_time] < buckets["__to"]))
    )
    joined = ev.join(buckets, cond, "left")
    return joined.select(
        *[ev[c] for c in events.columns],
        *[F.col(f"__v_{c}").alias(c) for c in carry],
    )
