"""Sets of hashed word shingles and their compressed min-hash registers."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

REGISTERS, MANTISSA = 128, 10
# Small sets hash every element once per register; larger ones share their elements out over the registers. Sets of a
# size in between do both, so two sets of similar size always have one kind in common.
SMALL, LARGE = 96, 72
# Chance that two different minima leave the same register.
COLLISION = 2.0 ** -MANTISSA


class _Hashes(dict):
    """Hashes of recent words. Workers live on after their task, so this stays small."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = h = xxhash.xxh64_intdigest(word)
        return h


_hashes = _Hashes()


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str, width: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words, A to Z in lower case.

    A text with fewer words has one shingle, all its words; a text without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(hashes))
    n = len(hashes) - width + 1
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
        out ^= out >> np.uint64(31)
    return np.unique(mix(out))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Salts of the registers, their first hash values, and where an empty register looks for a value."""
    rng = np.random.default_rng(20)
    salts = rng.integers(1, 1 << 63, REGISTERS, dtype=np.uint64)
    starts = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - REGISTERS.bit_length() + 1)
    return salts, starts, np.array([np.r_[j, rng.permutation(REGISTERS)] for j in range(REGISTERS)])


def _compress(minima: np.ndarray) -> np.ndarray:
    """Leading zeros and the ``MANTISSA`` bits after the first one, of 64-bit minima."""
    exact = np.maximum(minima, np.uint64(1))
    width = np.floor(np.log2(exact.astype(np.float64))).astype(np.int64)
    width -= (exact >> np.clip(width, 0, 63).astype(np.uint64)) == 0  # rounding up to the next power of two
    width = np.minimum(width, 63)
    shifted = exact << (63 - width).astype(np.uint64)
    fraction = (shifted >> np.uint64(63 - MANTISSA)) & np.uint64((1 << MANTISSA) - 1)
    return ((63 - width).astype(np.uint16) << np.uint16(MANTISSA)) | fraction.astype(np.uint16)


def registers(found: np.ndarray) -> tuple[bytes | None, bytes | None]:
    """The registers of a set for comparing it with small sets and with large sets."""
    salts, starts, probes = _tables()
    small = large = None
    if 0 < len(found) <= SMALL:
        small = _compress(mix(found[:, None] ^ salts).min(axis=0)).tobytes()
    if len(found) >= LARGE:
        at = np.searchsorted(found, starts)
        ends = np.r_[at[1:], len(found)]
        filled = at < ends
        minima = found[np.minimum(at, len(found) - 1)] << np.uint64(REGISTERS.bit_length() - 1)
        if not filled.all():
            minima = minima[probes[np.arange(REGISTERS), filled[probes].argmax(axis=1)]]
        large = _compress(minima).tobytes()
    return small, large


def jaccard(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sets."""
    both = np.intersect1d(a, b, assume_unique=True).size
    return both, len(a) + len(b) - both


def estimate(equal: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the share of equal registers, less the equality that chance brings."""
    return (equal - COLLISION) / (1 - COLLISION)
