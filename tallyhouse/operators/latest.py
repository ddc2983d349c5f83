"""Latest-wins reduction of keyed, versioned rows.

The warehouse keeps one current row per key: the version that is greatest in
a ranking tuple (the version column first, then the remaining columns in
schema order), compared field by field with NULL lowest.  Exact repeats are
harmless because identical rows rank equal and are identical.

The reduction is a ``groupBy(key).agg(max(struct(...)))``.  Unlike a
``row_number()`` window it aggregates partially before the shuffle, so a key
holding a large share of all rows is collapsed on the map side instead of
being sorted whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BEST = "__best"


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    *,
    order_names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row greatest in ``order`` (descending, NULL lowest).

    ``order`` lists ranking columns or expressions; columns not named in it
    are appended in their DataFrame order as final tie-breakers, so the
    choice is total and does not depend on partitioning or arrival order.
    Expressions need ``order_names``; they rank but are not returned.
    """
    key = list(key)
    payload = [c for c in df.columns if c not in key]
    if all(isinstance(o, str) for o in order):
        # As text the ranking is one expression, however many columns it has.
        names = [*order, *[c for c in payload if c not in order]]
        rank = F.expr(f"struct({', '.join(f'`{c}`' for c in names)})")
    else:
        exprs = [F.col(o).alias(o) if isinstance(o, str) else o.alias(order_names[i] if order_names else f"__rank{i}")
                 for i, o in enumerate(order)]
        rank = F.struct(*exprs, *[F.col(c) for c in payload if c not in order])
    best = df.groupBy(*key).agg(F.max(rank).alias(_BEST))
    return best.selectExpr(*[f"`{c}`" for c in key], *[f"{_BEST}.`{c}`" for c in payload])


def latest_by_version(df: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Keep the row with the greatest ``version`` per key; ties broken by the other columns."""
    return latest_per_key(df, key, [version])


def insert_if_absent(existing: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``existing`` unchanged, plus rows of ``new`` whose key is absent.

    An anti join, so applying it to its own output adds nothing.
    """
    missing = new.join(existing.select(*key), list(key), "left_anti")
    return existing.unionByName(missing)
