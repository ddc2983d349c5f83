"""Hold rows to a stored table's schema: types, column defaults and required columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(
    df: DataFrame,
    schema: T.StructType,
    defaults: Mapping[str, object] | None = None,
    required: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``schema``'s columns by name, cast to its types, and enforce it.

    A column missing from ``df`` takes its default (or NULL); a default
    fills only omitted columns, never explicit NULLs, as column defaults do.
    A NULL in a ``required`` column fails the job with the column named,
    instead of writing a row the table declares impossible. ``keep`` names
    further columns of ``df`` that pass through unchanged.
    """
    defaults = dict(defaults or {})
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            c = F.col(f.name).cast(f.dataType)
        else:
            c = F.lit(defaults.get(f.name)).cast(f.dataType)
        if f.name in required:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in required column {f.name}"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols, *keep)
