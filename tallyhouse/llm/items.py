"""Words for comparing texts with test items, and the items in blocks of a bounded size.

A word is a run of letters, digits and characters beyond ASCII; A to Z count as lower case. Test items are few next to a corpus,
but nothing limits them. They are therefore dealt into blocks that fit in every task, and texts meet one block
after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

BLOCK_WORDS = 100_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same rule for UTF-8 bytes: what is no part of a word becomes a space.
BYTES = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c > 127 else 32 for c in range(256))


def word_array(text: Column) -> Column:
    return F.regexp_extract_all(F.translate(text, UPPER, UPPER.lower()), F.lit(PATTERN), F.lit(0))


def blocks(rows: DataFrame, most: int = BLOCK_WORDS) -> Iterator[list]:
    """The rows (with an array ``words``) in lists of about ``most`` words together; a single row is never split."""
    total = rows.agg(F.sum(F.size("words"))).first()[0] or 0
    count = -(-total // most)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(*rows.columns), F.lit(max(count, 1))))
    for block in range(count):
        yield dealt.where(F.col("block") == block).drop("block").collect()


def numbered(texts: pa.Array, numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers, -1 for those without one, and how many words each text has."""
    ids = []
    for text in texts.cast(pa.binary()).to_pylist():
        words = text.translate(BYTES).split()
        ids.append(np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words)))
    return np.concatenate([np.zeros(0, np.int32), *ids]), np.fromiter(map(len, ids), np.int64, len(ids))
