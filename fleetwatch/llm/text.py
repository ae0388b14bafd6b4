"""Vectorised helpers over the UTF-8 bytes of an Arrow text column, used inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text handled at once; temporary arrays take about 40 times as much.
SLICE_BYTES = 2 << 20
#: ASCII white space: blank and the five controls from tab to carriage return.
BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: A kind of byte that belongs to the run on either side.
ANY_KIND = 255
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads 64-bit values evenly."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base², ... modulo 2^64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in runs of about ``slice_bytes``: (first row, their bytes, offsets of each text and the end).

    Nulls are empty texts. A text longer than ``slice_bytes`` is a run of its own.
    """
    column = column.cast(pa.large_string()).fill_null("") if column.null_count else column.cast(pa.large_string())
    if not len(column):
        return
    _, raw_offsets, raw = column.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class WordHasher:
    """64-bit hashes of words, equal for equal bytes on every machine."""

    def __init__(self):
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of data[start:end] for each pair: a polynomial over the bytes, shifted to the span's start."""
        total = self._sums(data)
        return mix((total[ends] - total[starts]) * self.down[starts])

    def grams(self, data: np.ndarray, size: int) -> np.ndarray:
        """The hash of each run of ``size`` bytes."""
        total = self._sums(data)
        return mix((total[size:] - total[:-size]) * self.down[: max(0, len(data) - size + 1)])

    def _sums(self, data: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(data):
            n = max(len(data) + 1, 2 * len(self.up))
            self.up, self.down = powers(BASE, n), powers(pow(BASE, -1, 1 << 64), n)
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.values[data] * self.up[: len(data)], out=total[1:])
        return total


def word_spans(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = ~BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of each maximal run of bytes of one kind, and the first run of each text (and the end).

    ``kinds`` gives the kind of each byte value; kind 0 separates runs, and ANY_KIND joins its neighbours.
    No run spans two texts.
    """
    kind = np.zeros(len(data) + 2, dtype=np.uint8)
    kind[1:-1] = kinds[data]
    change = kind[1:] != kind[:-1]
    if (kinds == ANY_KIND).any():
        change &= ((kind[1:] != ANY_KIND) & (kind[:-1] != ANY_KIND)) | (kind[1:] == 0) | (kind[:-1] == 0)
    change[offsets] = True
    starts = np.flatnonzero(change & (kind[1:] > 0))
    ends = np.flatnonzero(change & (kind[:-1] > 0))
    return starts, ends, np.searchsorted(starts, offsets)
