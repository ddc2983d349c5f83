"""Compare two states of a keyed table, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING, EXTRA, CHANGED = "missing", "extra", "changed"


def compare_tables(old: DataFrame, new: DataFrame, key: str, ignore: Sequence[str] = ()) -> DataFrame:
    """One row for each ``key`` that only one table has, or whose rows differ.

    Returns the key, ``difference`` ('missing' if only ``new`` has it, 'extra' if only ``old`` has it, else
    'changed'), ``changed_columns`` (comma-separated, in the order of ``new``; NULL unless changed) and the rows
    as the structs ``old`` and ``new``.  NULLs equal each other and differ from every value.  Both tables need unique
    keys and the same columns; those in ``ignore`` are not compared.
    """
    columns = [c for c in new.columns if c != key]
    sides = [t.select(key, F.struct(*columns).alias(name)) for t, name in ((old, "old"), (new, "new"))]
    differing = F.concat_ws(",", *[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c))
                                   for c in columns if c not in ignore])
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    kind = F.when(F.col("old").isNull(), MISSING).when(F.col("new").isNull(), EXTRA).when(differing != "", CHANGED)
    found = sides[0].join(sides[1], key, "full").select(
        key, kind.alias("difference"), F.when(both, differing).alias("changed_columns"), "old", "new")
    return found.where(F.col("difference").isNotNull())
