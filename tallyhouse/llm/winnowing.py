"""Fingerprints of texts by winnowing, as column expressions.

Every run of ``gram`` words gets a hash. Of each ``window`` consecutive hashes the smallest is kept, the rightmost of equal ones,
with its position. Two texts that share ``gram + window - 1`` words in a row therefore share a fingerprint entry, and its
positions tell where.

Case of letters and the kind of white space do not count. A text with fewer words than ``gram`` has one entry, for all its
words; null and empty texts have that of no words. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

GRAM, WINDOW = 4, 6
SPACE = " \t\n\x0b\f\r"
LAST = (1 << 32) - 1  # positions count down from here in the lower half, so equal hashes order from right to left


def _rolling(values: Column, width: int, join: Callable[[Column, Column], Column]) -> Column:
    """``join`` over each ``width`` consecutive values, from the results for half the width."""
    if width == 1:
        return values
    half = (width + 1) // 2
    part = _rolling(values, half, join)
    count = F.greatest(F.size(part) - (width - half), F.lit(0))
    return F.zip_with(F.slice(part, F.lit(1), count), F.slice(part, F.lit(1 + width - half), count), join)


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The kept entries as an array of longs: 31 bits of hash, then the position counted down."""
    words = F.split(F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(SPACE)), r"[\x20\x09-\x0D]+")

    def placed(grams: Column) -> Column:
        return F.transform(grams, lambda h, i: F.shiftleft(h.bitwiseAND(0x7FFFFFFF), 32) + (F.lit(LAST) - i))

    def hashed(words: Column) -> Column:
        single = F.transform(words, lambda w: F.xxhash64(w))
        grams = _rolling(single, gram, lambda a, b: F.xxhash64(a, b))
        return placed(F.when(F.size(words) < gram, F.array(F.xxhash64(F.array_join(words, " ")))).otherwise(grams))

    def kept(entries: Column) -> Column:
        least = _rolling(entries, window, lambda a, b: F.least(a, b))
        return F.when(F.size(entries) < window, F.array(F.array_min(entries))).otherwise(F.array_distinct(least))

    # transform() over a single element holds each intermediate array, so that it is computed once.
    return F.transform(F.transform(F.array(words), hashed), kept)[0]


def positions(prints: Column) -> Column:
    """Where each entry's words start, counted from 0."""
    return F.transform(prints, lambda v: F.lit(LAST) - v.bitwiseAND(LAST))


def as_text(prints: Column) -> Column:
    return F.array_join(F.transform(prints, lambda v: F.hex(v)), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes of two fingerprints that both have, from 0 to 1."""
    a, b = (F.transform(x, lambda v: F.shiftright(v, 32)) for x in (a, b))
    pair = F.array(F.struct(F.size(F.array_intersect(a, b)).alias("both"), F.size(F.array_union(a, b)).alias("all")))
    return F.transform(pair, lambda n: n["both"] / n["all"])[0]
