"""Exact ranks over large groups without putting a group in one task.

``row_number()`` over a window partitioned by a coarse column (for example
the marketplace) sorts the whole group in a single task.  ``global_rank``
instead range-partitions the rows on (group, order) so the sort is spread
over many tasks, numbers rows within each sorted partition, and adds the
number of rows of the same group in all earlier partitions.  The offsets
table has one row per (partition, group), so its size is bounded by the
partition count times the groups a partition spans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import shared_work_dir

_PID = "__pid"
_POS = "__pos"
_ROW_BITS = 33


def global_rank(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    name: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group by ``order``.

    ``order`` must be a total order (end it with a unique column) so the
    ranks are deterministic.  The sorted frame is checkpointed to the
    cluster's checkpoint folder, so the numbering survives lost executors.
    """
    shared_work_dir(df.sparkSession)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    keys = [F.col(g).asc() for g in group] + list(order)
    sorted_df = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    numbered = sorted_df.withColumn("__mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("__mid", _ROW_BITS).alias(_PID),
        (F.col("__mid") - F.shiftleft(F.shiftright("__mid", _ROW_BITS), _ROW_BITS)).alias(_POS),
    ).drop("__mid")
    numbered = numbered.checkpoint(eager=True)
    # Within a partition rows of a group are contiguous; the group's first
    # row position there tells where that group's run starts.
    runs = numbered.groupBy(_PID, *group).agg(
        F.count(F.lit(1)).alias("__n"), F.min(_POS).alias("__start")
    )
    w = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    ranked = numbered.join(offsets.select(_PID, *group, "__before", "__start"), [_PID, *group])
    rank = F.col("__before") + F.col(_POS) - F.col("__start") + 1
    return ranked.withColumn(name, rank.cast("long")).drop(_PID, _POS, "__before", "__start")


def running_total(df: DataFrame, order: Sequence[Column], value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before each row by ``order``, 0 for the first.

    The rows are sorted over many tasks. Each sums up its own part, and a table with one row for each part
    says what comes before it. ``order`` must be a total order. The sorted frame is checkpointed, since
    its parts must stay the same in both uses.
    """
    shared_work_dir(df.sparkSession)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    parts = df.repartitionByRange(n, *order).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy(_PID).agg(F.sum(value).alias("__sum")).select(
        _PID, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    within = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("__before") + F.coalesce(F.sum(value).over(within), F.lit(0))
    return parts.join(offsets, _PID).withColumn(name, before).drop(_PID, "__before")
