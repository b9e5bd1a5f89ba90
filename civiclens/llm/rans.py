"""Range asymmetric numeral system (rANS) coding of integer arrays with a static table.

A block interleaves ``LANES`` coder states that share one stream of 32-bit words: step t
codes the values t*LANES to (t+1)*LANES-1, one for each lane, so each step is a handful of
array operations. Every ``CHECKPOINT`` steps the block keeps the states and the place in
the stream; decoding can begin at any of these points, in parallel or for a part alone.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

BITS = 20  # frequencies sum to 2**BITS
LANES = 2048
CHECKPOINT = 256
LOW = np.uint64(1 << 31)  # states stay in [2**31, 2**63)
WORD = np.uint64(32)


@dataclass
class FrequencyTable:
    """Frequencies of all symbols, scaled to sum to 2**BITS; symbols never seen have 0."""

    freq: np.ndarray

    def __post_init__(self) -> None:
        self.freq = self.freq.astype(np.uint64)
        self.base = np.concatenate([[0], np.cumsum(self.freq)[:-1]]).astype(np.uint64)
        self._symbols: np.ndarray | None = None

    @property
    def symbols(self) -> np.ndarray:
        """Symbol of each of the 2**BITS slots."""
        if self._symbols is None:
            self._symbols = np.repeat(np.arange(len(self.freq), dtype=np.uint32), self.freq.astype(np.int64))
        return self._symbols


def frequency_table(counts: np.ndarray) -> FrequencyTable:
    """Scale counts to 2**BITS, giving every symbol seen at least 1."""
    total, scale = int(counts.sum()), 1 << BITS
    if np.count_nonzero(counts) > scale // 2:
        raise ValueError(f"more than {scale // 2} distinct symbols; raise BITS")
    if not total:
        return FrequencyTable(np.zeros(len(counts), np.int64))
    freq = np.where(counts > 0, np.maximum(1, np.floor(counts / total * scale)), 0).astype(np.int64)
    order = np.argsort(-freq, kind="stable")
    rest = scale - int(freq.sum())
    k = 0
    while rest:  # the most frequent symbols absorb what rounding has left over
        i = order[k]
        change = rest if rest > 0 else -min(-rest, int(freq[i]) // 2)
        freq[i] += change
        rest -= change
        k += 1
    return FrequencyTable(freq)


def encode(values: np.ndarray, table: FrequencyTable) -> tuple[bytes, bytes]:
    """(words, checkpoints) of a block; checkpoint k holds the place and states before step k*CHECKPOINT."""
    steps = -(-len(values) // LANES)
    state = np.full(LANES, LOW, np.uint64)
    chunks: list[np.ndarray] = []
    marks: list[tuple[int, np.ndarray]] = []
    written = 0
    limit = np.uint64(63 - BITS)
    for t in range(steps - 1, -1, -1):
        v = values[t * LANES:(t + 1) * LANES]
        x, f = state[:len(v)], table.freq[v]
        full = x >= (f << limit)
        if full.any():
            chunk = x[full].astype("<u4")
            chunks.append(chunk)
            written += len(chunk)
            x = np.where(full, x >> WORD, x)
        quotient = x // f
        state[:len(v)] = (quotient << np.uint64(BITS)) + (x - quotient * f) + table.base[v]
        if t % CHECKPOINT == 0:
            marks.append((written, state.copy()))
    words = np.concatenate(chunks[::-1]).tobytes() if chunks else b""
    points = b"".join(np.uint64(written - at).tobytes() + s.astype("<u8").tobytes() for at, s in reversed(marks))
    return words, points


def decode(words: bytes, points: bytes, n: int, table: FrequencyTable, first: int = 0, last: int | None = None) -> np.ndarray:
    """Values of the checkpoint ranges ``first`` to ``last`` (exclusive; None: to the end) of a block of ``n`` values."""
    stream = np.frombuffer(words, "<u4")
    marks = np.frombuffer(points, "<u8").reshape(-1, LANES + 1)
    last = len(marks) if last is None else last
    begin, end = first * CHECKPOINT * LANES, min(n, last * CHECKPOINT * LANES)
    out = np.empty(max(0, end - begin), np.uint32)
    if not len(out):
        return out
    at, state = int(marks[first, 0]), marks[first, 1:].astype(np.uint64)
    mask = np.uint64((1 << BITS) - 1)
    for i in range(0, len(out), LANES):
        m = min(LANES, len(out) - i)
        x = state[:m]
        slot = x & mask
        v = table.symbols[slot]
        out[i:i + m] = v
        x = table.freq[v] * (x >> np.uint64(BITS)) + slot - table.base[v]
        low = np.flatnonzero(x < LOW)
        if len(low):
            x[low] = (x[low] << WORD) | stream[at:at + len(low)]
            at += len(low)
        state[:m] = x
    return out


def checksum(*parts: bytes) -> int:
    crc = 0
    for part in parts:
        crc = zlib.crc32(part, crc)
    return crc
