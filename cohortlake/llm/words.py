"""Vectorised word splitting and hashing of Arrow text columns.

A word is a maximal run of ASCII digits, letters (A-Z count as a-z) and any
characters outside ASCII. Everything works on UTF-8 bytes of many texts at
once, so a task's cost is a few array passes, whatever the length of one text.
Hashes depend on the content alone and are equal on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_WORD = np.zeros(256, bool)
IS_WORD[48:58] = IS_WORD[97:123] = IS_WORD[128:] = True

BASE = np.uint64(0x9E3779B97F4A7C15)
OTHER_BASE = np.uint64(0xC2B2AE3D27D4EB4D)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = np.array(x, np.uint64)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@lru_cache(maxsize=4)
def _byte_values(base: int) -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int, base: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i up to n; kept up to one piece's length."""
    up, down = _POWERS.get(int(base), (None, None))
    if up is None or len(up) <= n:
        size = max(n, PIECE_BYTES) + 1
        up, down = np.full(size, base), np.full(size, np.uint64(pow(int(base), -1, 2**64)))
        up[0] = down[0] = 1
        np.multiply.accumulate(up, out=up)
        np.multiply.accumulate(down, out=down)
        if size <= 2 * PIECE_BYTES:
            _POWERS[int(base)] = up, down
    return up, down


class RollingHash:
    """Hashes of any stretches of a byte array, from one prefix sum."""

    def __init__(self, data: np.ndarray, base: np.uint64 = BASE):
        up, self._down = _powers(len(data), base)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values(int(base))[data] * up[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._down[start]

    def windows(self, start: int, end: int, width: int) -> np.ndarray:
        """Hashes of all stretches of `width` bytes that start from `start` and end by `end`."""
        n = max(0, end - start - width + 1)
        return (self._sums[start + width : start + width + n] - self._sums[start : start + n]) * self._down[start : start + n]


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts and ends; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    kind = pa.large_binary() if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else pa.large_string()
    texts = pc.fill_null(texts.cast(kind), b"" if kind == pa.large_binary() else "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about `size` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            reach = (ends[at - 1] if at else 0) + size
            to = max(at + 1, int(np.searchsorted(ends, reach, "right")))
            yield batch.slice(at, to - at)
            at = to


@dataclass
class Words:
    """Words of several texts in order: their hashes, the text each belongs to, and their byte ranges."""

    hashes: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    counts: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def first(self) -> np.ndarray:
        """Index of each text's first word, with the total at the end."""
        return np.concatenate([[0], np.cumsum(self.counts)])


def split_words(texts: pa.Array) -> Words:
    data, offsets = flat(texts)
    data = LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = IS_WORD[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    upto = np.searchsorted(start, offsets)
    counts = np.diff(upto)
    hashes = mix(RollingHash(data).of(start, end)) if len(start) else np.zeros(0, np.uint64)
    return Words(hashes, np.repeat(np.arange(len(counts)), counts), start, end, counts, data, offsets)


def shingles(hashes: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words within one text, and the index of each run's first word."""
    total = len(hashes) - n + 1
    if total <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(doc[:total] == doc[n - 1 :])
    value = np.zeros(len(at), np.uint64)
    for k in range(n):
        value = value * BASE + hashes[at + k]
    return mix(value), at
