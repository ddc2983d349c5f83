"""Deterministic 64-bit surrogate keys for the fact table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_encoding(*parts: Column | str) -> Column:
    """Unambiguous text encoding of several values.

    Each value is written as ``<character length>:<text>``; a NULL is written
    as ``-``.  The length prefix keeps ``('ab', 'c')`` and ``('a', 'bc')``
    apart, and NULL stays distinct from any text (``concat_ws`` would drop it).
    """
    pieces = []
    for p in parts:
        text = _as_col(p).cast("string")
        pieces.append(
            F.when(text.isNull(), F.lit("-")).otherwise(
                F.concat(F.length(text).cast("string"), F.lit(":"), text)
            )
        )
    return F.concat(*pieces)


def fact_key(*parts: Column | str) -> Column:
    """Unsigned 64-bit key: the first 16 hex digits of the MD5 of ``key_encoding``.

    Returned as ``decimal(20,0)`` because an unsigned 64-bit value overflows
    ``bigint``.  ``fact_key('W1', 'P1', 100)`` is 15692150488193552907.
    """
    digest = F.md5(key_encoding(*parts))
    return F.conv(F.substring(digest, 1, 16), 16, 10).cast("decimal(20,0)")
