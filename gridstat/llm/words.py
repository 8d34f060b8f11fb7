"""Words of whole Arrow text columns, as numpy arrays.

A text column is one run of UTF-8 bytes with offsets. Word boundaries, word
hashes and hashes of word runs are computed for many texts at once; no text
is cut, and memory is bounded by working through slices of a few megabytes
(a single longer text is one slice).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SLICE_TEXTS = 1 << 14

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes inside words that end only at a blank (space, tab to carriage return).
BLANK_SEPARATED = np.ones(256, dtype=bool)
BLANK_SEPARATED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes inside words made of digits, letters and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20090101)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, size: int) -> np.ndarray:
    """Powers 0 to size - 1 of the hash base ("up") or of its inverse ("down"), modulo 2**64."""
    table = _powers[kind]
    while len(table) < size:
        step = np.uint64(pow(_BASE if kind == "up" else _INVERSE, len(table), 1 << 64))
        table = np.concatenate([table, table * step])
    _powers[kind] = table
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the splitmix finaliser), so that every bit is usable as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of texts ``first`` to ``last`` - 1 of a column, in order.

    ``start`` and ``end`` are byte positions in ``data``; ``of[i]`` to
    ``of[i + 1]`` are the words of the slice's text i.
    """

    first: int
    last: int
    data: np.ndarray
    text_bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    of: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.of)

    @property
    def text(self) -> np.ndarray:
        """Each word's text, counted from ``first``."""
        return np.repeat(np.arange(self.last - self.first), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * _power_table("up", n), out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * _power_table("down", n + 1)[self.start])


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's offsets (from 0) and UTF-8 bytes; a NULL text has no bytes."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about ``size`` bytes together, each with one text at least."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, min(first + SLICE_TEXTS, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1))
        yield first, last
        first = last


def words(column: pa.Array, inside: np.ndarray, lower: bool = True, size: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of a text column, slice by slice; ``inside`` tells the bytes that words consist of."""
    offsets, data = column_bytes(column)
    for first, last in slices(offsets, size):
        bounds = offsets[first:last + 1] - offsets[first]
        piece = data[offsets[first]:offsets[last]]
        if lower:
            piece = LOWER[piece]
        is_word = inside[piece]
        # A word starts where the byte before is outside or belongs to the text before.
        opens, closes = is_word.copy(), is_word.copy()
        opens[1:] &= ~is_word[:-1]
        closes[:-1] &= ~is_word[1:]
        edges = bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(piece))]
        opens[edges] = is_word[edges]
        closes[edges - 1] = is_word[edges - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        yield Words(first, last, piece, bounds, start, end, np.searchsorted(start, bounds))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values; run i starts at value i."""
    n = max(0, len(hashes) - length + 1)
    out = np.full(n, np.uint64(length))
    for k in range(length):
        out = mix(out * np.uint64(_BASE) + hashes[k:k + n])
    return out


def run_starts(of: np.ndarray, length: int) -> np.ndarray:
    """Start positions of the runs of ``length`` words that lie inside one text."""
    total = int(of[-1])
    inside = np.zeros(total + 1, np.int64)
    counts = np.diff(of)
    whole = counts >= length
    np.add.at(inside, of[:-1][whole], 1)
    np.add.at(inside, of[1:][whole] - length + 1, -1)
    return np.flatnonzero(np.cumsum(inside)[:total] > 0)
