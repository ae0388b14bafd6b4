"""Texts cut into parts that tokenizers treat alone, and what a worker has learnt of each distinct part.

A part is white space and the characters up to the next white space. Neither byte-level nor piece
tokenizers have a token that spans the end of one part and the start of the next, so each distinct part
is encoded once and texts are put together from their parts.
"""

from __future__ import annotations

import itertools

import numpy as np

from fleetwatch.llm.text import BLANK, WordHasher

#: A character that ends with one of these bytes may be white space beyond ASCII, or the sign that piece
#: tokenizers write for a blank. No part starts behind it.
MAYBE_BLANK = BLANK.copy()
MAYBE_BLANK[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True


def part_spans(data: np.ndarray, offsets: np.ndarray, opens: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the parts of each text, and the first part of each text (and the end).

    ``opens`` tells for each byte value whether a part may start with it.
    """
    begin = np.zeros(len(data) + 1, dtype=bool)
    begin[1:-1] = opens[data[1:]] & ~MAYBE_BLANK[data[:-1]]
    begin[offsets] = True
    begin[len(data)] = False
    starts = np.flatnonzero(begin)
    return starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, offsets)


class Ragged:
    """Runs of numbers of different lengths, held as one array."""

    def __init__(self, dtype):
        self.start = self.size = np.empty(0, dtype=np.int64)
        self.values = np.empty(0, dtype=dtype)

    def extend(self, runs: list) -> None:
        size = np.fromiter(map(len, runs), dtype=np.int64, count=len(runs))
        self.start = np.concatenate([self.start, len(self.values) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        more = np.fromiter(itertools.chain.from_iterable(runs), dtype=self.values.dtype, count=int(size.sum()))
        self.values = np.concatenate([self.values, more])

    def take(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs at ``places`` behind each other, and where each starts (and the end)."""
        size = self.size[places]
        total = np.concatenate([[0], np.cumsum(size)])
        return self.values[np.repeat(self.start[places] - total[:-1], size) + np.arange(total[-1])], total


class Parts:
    """Numbers the distinct parts in the order in which a worker meets them; equal parts are told by a 64-bit hash."""

    def __init__(self):
        self.hasher = WordHasher()
        self.forget()

    def forget(self) -> None:
        self.known = np.empty(0, dtype=np.uint64)
        self.number = np.empty(0, dtype=np.int64)

    def places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[str]]:
        """The number of each part, and the text of those met for the first time, in the order of their numbers."""
        distinct, first, place = np.unique(self.hasher.spans(data, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, distinct)
        unknown = at == len(self.known)
        unknown[~unknown] = self.known[at[~unknown]] != distinct[~unknown]
        new, raw = first[unknown], data.tobytes()
        self.number = np.insert(self.number, at[unknown], len(self.number) + np.arange(len(new)))
        self.known = np.insert(self.known, at[unknown], distinct[unknown])
        return self.number[(at + np.cumsum(unknown) - unknown)[place]], [raw[s:e].decode() for s, e in zip(starts[new], ends[new])]
