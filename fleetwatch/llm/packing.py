"""Pack tokenised documents into training sequences by the sum-of-squares rule.

Each task packs its own documents as they come, so neither text nor tokens are shuffled. An array
counts the open sequences at each fill level; a document goes where the sum of the squared counts
stays smallest, which keeps many different gaps open for later documents.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fleetwatch.llm.text import ANY_KIND, BLANK, LOWER, WordHasher, text_slices, word_spans

SEQUENCE_TOKENS = 4096
END_ID = 2
#: Token ids remembered for words that a Python worker has already seen, in this task or an earlier one.
CACHED_IDS = 5_000_000
#: Text split into words at once; bounds a task's memory, as temporary arrays take about 40 times as much.
SLICE_BYTES = 1 << 20
#: Letters, digits and signs of ASCII never share a token. Apostrophes may, as in 's, and so may bars, as in
#: special tokens, and bytes of other scripts.
KINDS = np.where(BLANK, 0, 2).astype(np.uint8)
KINDS[65:91] = KINDS[97:123] = 1
KINDS[48:58] = 3
KINDS[[39, 124]] = KINDS[128:] = ANY_KIND
#: Words with these keep their case: special tokens are told apart by it, and some capitals join with a mark
#: only in lower case, which the tokenizer must not see before its own joining.
CASED = np.arange(256) >= 128
CASED[124] = True
PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


def lower_plain_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``data`` with the words in lower case that hold no CASED byte, so that fewer distinct ones are encoded."""
    lower, at = LOWER[data], np.flatnonzero(CASED[data])
    cased = np.searchsorted(at, starts) < np.searchsorted(at, ends)
    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[starts[cased]] = 1
    change[ends[cased]] -= 1
    return np.where(np.cumsum(change[:-1], dtype=np.int8) > 0, data, lower)


class WordTokenizer:
    """Token ids of whole texts, for lower-casing tokenizers whose tokens never span white space or kinds of signs.

    Each distinct word is encoded once; texts are put together from the ids of their words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.encode = Tokenizer.from_file(path).encode_batch
        self.hasher = WordHasher()
        self.forget()

    def forget(self) -> None:
        self.known = np.empty(0, dtype=np.uint64)
        self.start = self.size = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.uint32)

    def learn(self, words: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each word among the known ones, after encoding the new ones."""
        distinct, first, place = np.unique(words, return_index=True, return_inverse=True)
        if len(self.ids) > CACHED_IDS:
            self.forget()
        at = np.searchsorted(self.known, distinct)
        unknown = at == len(self.known)
        unknown[~unknown] = self.known[at[~unknown]] != distinct[~unknown]
        new, raw = first[unknown], data.tobytes()
        encoded = [x.ids for x in self.encode([raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[new], ends[new])], add_special_tokens=False)]
        size = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        start = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(encoded), dtype=np.uint32, count=int(size.sum()))])
        # New words go between the known ones, which moves each word up by the new ones before it.
        self.known, self.start, self.size = (np.insert(old, at[unknown], more) for old, more in ((self.known, distinct[unknown]), (self.start, start), (self.size, size)))
        return (at + np.cumsum(unknown) - unknown)[place]

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        for _, data, offsets in text_slices(column, SLICE_BYTES):
            starts, ends, first = word_spans(data, offsets, KINDS)
            data = lower_plain_words(data, starts, ends)
            place = self.learn(self.hasher.spans(data, starts, ends), data, starts, ends)
            size = self.size[place]
            total = np.concatenate([[0], np.cumsum(size)])
            ids = self.ids[np.repeat(self.start[place] - total[:-1], size) + np.arange(total[-1])]
            for a, b in itertools.pairwise(total[first]):
                yield ids[a:b]


@functools.lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that each learns from those before it."""
    return WordTokenizer(path)


class SumOfSquares:
    """Open sequences of one task. A piece is [doc_id, start, ids, tokens of its document]."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, dtype=np.int64)
        self.open: list[list[list]] = [[] for _ in range(capacity)]

    def level_for(self, size: int) -> int:
        """The fill level to add ``size`` tokens to; 0 opens a sequence. Of equals, the fullest."""
        top = self.capacity - size
        levels = self.counts[1 : top + 1]
        # Twice the change of the sum of squares, less what all choices share; a full sequence counts no more.
        cost = np.where(levels > 0, 2 * (self.counts[size + 1 : self.capacity + 1] - levels) + 2, np.iinfo(np.int64).max)
        if len(cost) and levels[-1] > 0:
            cost[-1] = 1 - 2 * levels[-1]
        best = len(cost) - int(np.argmin(cost[::-1])) if len(cost) else 0
        return best if best and cost[best - 1] <= 2 * self.counts[size] + 1 else 0

    def add(self, piece: list) -> list[list] | None:
        """Place a piece shorter than a sequence; returns the sequence's pieces if that fills it."""
        size = len(piece[2])
        level = self.level_for(size)
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        pieces.append(piece)
        if level + size == self.capacity:
            return pieces
        self.open[level + size].append(pieces)
        self.counts[level + size] += 1
        return None

    def close(self) -> Iterator[list[list]]:
        """The sequences still open, after cutting pieces of the emptiest to fill the fullest."""
        left = deque(pieces for level in range(self.capacity - 1, 0, -1) for pieces in self.open[level])
        while left:
            pieces = left.popleft()
            gap = self.capacity - sum(len(ids) for _, _, ids, _ in pieces)
            while gap and left:
                if not left[-1]:
                    left.pop()
                    continue
                doc_id, start, ids, tokens = left[-1].pop()
                cut = max(0, len(ids) - gap)
                pieces.append([doc_id, start + cut, ids[cut:], tokens])
                gap -= len(ids) - cut
                if cut:
                    left[-1].append([doc_id, start, ids[:cut], tokens])
            if pieces:
                yield pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Lay every token of every document into sequences of ``capacity`` tokens, one row for each piece.

    A document is its text's token ids and then ``end_id``; a null or empty text is ``end_id`` alone.
    Documents are cut where a sequence ends. At most one sequence of each task isn't full.
    Returns ``doc_id``, ``start`` and ``length`` within the document, ``ids_crc32`` of the little-endian
    32-bit ids, ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. Repeated rows are packed
    each; null ids stay null. An empty table gives no pieces.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = worker_tokenizer(tokenizer_path), SumOfSquares(capacity)
        sequence, rows = TaskContext.get().partitionId() << 36, []

        def lay(pieces: list[list]) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, ids, tokens in pieces:
                rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), tokens, sequence, offset))
                offset += len(ids)
            sequence += 1

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)
            rows.clear()
            return out

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.texts(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id))
                whole = len(ids) // capacity * capacity
                for start in range(0, whole, capacity):
                    lay([[doc_id, start, ids[start : start + capacity], len(ids)]])
                if whole < len(ids) and (full := packer.add([doc_id, whole, ids[whole:].copy(), len(ids)])):
                    lay(full)
                if len(rows) >= 10_000:
                    yield flush()
        for pieces in packer.close():
            lay(pieces)
        if rows:
            yield flush()

    return docs.select(docs[id_col].cast("long"), docs[text_col]).mapInArrow(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
