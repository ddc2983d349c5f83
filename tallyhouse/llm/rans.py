"""A static range asymmetric numeral system over token ids.

A block of ids is dealt over ``LANES`` interleaved coder states, so each step encodes or decodes one id
of every lane with array operations. Every ``STRIDE`` steps the encoder keeps a checkpoint (all states and the
position in the stream), so the segments of a block decode independently, each against its own checksum.
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np

LANES, STRIDE = 1024, 256
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
HEAD = struct.Struct("<4sIIIQI")  # magic, lanes, stride, segments, ids, stream words
MAGIC = b"RNS1"


class FrequencyTable:
    """Frequencies of token ids, scaled to a power of two; every id that occurs keeps at least 1."""

    def __init__(self, counts: np.ndarray):
        counts = np.asarray(counts, np.float64)
        present = int(np.count_nonzero(counts))
        if not present:
            counts, present = np.ones(1), 1
        self.bits = min(30, max(12, present.bit_length() + 4))
        total = 1 << self.bits
        scaled = np.where(counts > 0, np.maximum(1, np.floor(counts * (total / counts.sum()))), 0).astype(np.int64)
        left = total - int(scaled.sum())
        order = np.argsort(-scaled, kind="stable")
        if left >= 0:
            scaled[order[0]] += left
        for i in order if left < 0 else ():
            taken = min(int(scaled[i]) // 2, -left)
            scaled[i] -= taken
            left += taken
            if not left:
                break
        self.frequency = scaled.astype(np.uint64)
        self.start = (np.cumsum(scaled) - scaled).astype(np.uint64)
        self.filler = int(order[0])
        self._symbols: np.ndarray | None = None

    @property
    def symbols(self) -> np.ndarray:
        """The id that owns each slot of the scaled range."""
        if self._symbols is None:
            self._symbols = np.repeat(np.arange(len(self.frequency), dtype=np.uint32), self.frequency.astype(np.int64))
        return self._symbols


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    steps = -(-len(ids) // LANES)
    grid = np.full(steps * LANES, table.filler, np.uint32)
    grid[:len(ids)] = ids
    grid = grid.reshape(steps, LANES)
    bits, limit = np.uint64(table.bits), np.uint64(63 - table.bits)
    state, words, marks, written = np.full(LANES, LOW, np.uint64), [], [], 0
    for step in range(steps - 1, -1, -1):
        size, start = table.frequency[grid[step]], table.start[grid[step]]
        full = state >= size << limit
        if full.any():
            out = state[full]
            words.append(out.astype(np.uint32))
            written += len(out)
            state[full] = out >> WORD
        quotient = state // size
        state = (quotient << bits) + (state - quotient * size) + start
        if step % STRIDE == 0:
            at = step * LANES
            marks.append((written, crc32(ids[at:at + STRIDE * LANES].astype("<u4").tobytes()), state.copy()))
    stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
    parts = [HEAD.pack(MAGIC, LANES, STRIDE, len(marks), len(ids), len(stream))]
    for done, check, states in reversed(marks):
        parts += [struct.pack("<II", written - done, check), states.astype("<u8").tobytes()]
    return b"".join([*parts, stream.astype("<u4").tobytes()])


def decode_block(data: bytes, table: FrequencyTable, segments: range | None = None) -> np.ndarray:
    """The ids of a block, or of some of its segments; raises ValueError if a checksum differs."""
    magic, lanes, stride, count, n, length = HEAD.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a block of encoded ids")
    entry = 8 + 8 * lanes
    stream = np.frombuffer(data, "<u4", length, HEAD.size + entry * count).astype(np.uint64)
    bits, low_bits, symbols = np.uint64(table.bits), np.uint64((1 << table.bits) - 1), table.symbols
    out = []
    for k in segments if segments is not None else range(count):
        at, check = struct.unpack_from("<II", data, HEAD.size + entry * k)
        state = np.frombuffer(data, "<u8", lanes, HEAD.size + entry * k + 8).astype(np.uint64)
        size = min(n - k * stride * lanes, stride * lanes)
        grid = np.empty((-(-size // lanes), lanes), np.uint32)
        for row in grid:
            slot = state & low_bits
            row[:] = symbol = symbols[slot]
            state = table.frequency[symbol] * (state >> bits) + slot - table.start[symbol]
            short = np.flatnonzero(state < LOW)
            if len(short):
                state[short] = (state[short] << WORD) | stream[at:at + len(short)]
                at += len(short)
        ids = grid.reshape(-1)[:size]
        if crc32(ids.astype("<u4").tobytes()) != check:
            raise ValueError(f"segment {k} is damaged")
        out.append(ids)
    return np.concatenate(out) if out else np.zeros(0, np.uint32)
