"""Words of Arrow text columns as numpy arrays of positions and hashes.

A word is a run of bytes other than space and the control characters tab to
carriage return. All functions work on whole columns at once, so their cost is
a few array passes per byte and no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
"""Texts are worked on in slices of about this size, which keeps temporary arrays small."""

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15 | 5


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (a bijection, so distinct inputs stay distinct)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = np.full(size, _BASE, np.uint64)
    inverse = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    base[0] = inverse[0] = 1
    return np.multiply.accumulate(base), np.multiply.accumulate(inverse)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of ``values[start:end]`` for every span, from one running sum."""
    power, inverse = _powers(1 << max(16, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return mix64((total[ends] - total[starts]) * inverse[starts])


def order_in_rows(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """The order that sorts hashes by row and brings equal ones together.

    Sorting by one number is far faster than by two, so the row number takes the
    place of the last bits of the hash. Different hashes get mixed up no more
    often than 64-bit hashes of different tokens are equal.
    """
    bits = np.uint64(max(1, int(n_rows).bit_length()))
    return np.argsort(rows.astype(np.uint64) << (np.uint64(64) - bits) | hashes >> bits)


def text_slices(batches: Iterable[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(text_bytes(batch.column(column)))
        row = 0
        while row < batch.num_rows:
            done = ends[row - 1] if row else 0
            upto = max(row + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(row, upto - row)
            row = upto


def text_bytes(column: pa.Array) -> np.ndarray:
    """Bytes of every text, 0 for null."""
    return np.diff(text_data(column)[1])


class Words:
    """The words of a text column: word ``k`` is ``data[starts[k]:ends[k]]``.

    ``first[r]:first[r + 1]`` are the words of row ``r``. A null text has none.
    """

    def __init__(self, column: pa.Array, lower: bool = False, inside: np.ndarray = ~_SEPARATOR):
        """lower: fold A-Z. inside: for each of the 256 bytes, whether it belongs to a word."""
        self.data, self.offsets = text_data(column)
        if lower:
            self.data = _LOWER[self.data]
        inside = inside[self.data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """One 64-bit hash per word, or of its first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.starts + longest, self.ends)
        return span_hashes(_BYTE_VALUE[self.data], self.starts, ends)

    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_data(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each row in them, without a copy if nothing is null."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]
