"""Pack tokenised documents into few sequences by best-fit decreasing.

Documents are tokenised where they are read; only their lengths are shuffled. Pieces are dealt into groups
of bounded size by a hash, so each group holds long and short ones alike, and each group is packed from its
longest piece down. A segment tree over the room left in open sequences finds the tightest one that fits.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import materialize
from fleetwatch.llm.parts import Parts, Ragged, part_spans
from fleetwatch.llm.text import text_slices

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces packed by one task, about. A group leaves less than one sequence unfilled, of some thousands.
GROUP_PIECES = 20_000
#: Token ids a Python worker remembers before it starts afresh.
CACHED_IDS = 5_000_000
SLICE_BYTES = 1 << 20
PIECES = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("place", pa.int64()),
])


class ByteTokenizer:
    """Token ids of whole texts under a byte-level tokenizer."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.encode = Tokenizer.from_file(path).encode_batch
        self.parts, self.ids = Parts(), Ragged(np.uint32)

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        for _, data, offsets in text_slices(column, SLICE_BYTES):
            if len(self.ids.values) > CACHED_IDS:
                self.parts.forget()
                self.ids = Ragged(np.uint32)
            starts, ends, first = part_spans(data, offsets)
            places, new = self.parts.places(data, starts, ends)
            self.ids.extend([x.ids for x in self.encode(new, add_special_tokens=False)])
            ids, total = self.ids.take(places)
            for a, b in zip(total[first[:-1]], total[first[1:]]):
                yield ids[a:b]


@functools.lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer for all tasks of a Python worker, so that each learns from those before it."""
    return ByteTokenizer(path)


class RoomTree:
    """A segment tree over the room left: each node counts the open sequences whose room lies in its range."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def tightest(self, size: int) -> int | None:
        """The least room of an open sequence that takes ``size`` tokens."""
        count, node = self.count, size + self.leaves
        if not count[node]:
            # Up to the first range on the right that holds a sequence, then down to its least room.
            while node & 1 or not count[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not count[2 * node])
        return node - self.leaves


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset in it) of pieces given in falling order of size, each placed where the least room is left."""
    tree, open_with = RoomTree(capacity), [[] for _ in range(capacity + 1)]
    sequence, offset, used = np.empty(len(sizes), dtype=np.int64), np.empty(len(sizes), dtype=np.int64), 0
    for i, size in enumerate(sizes.tolist()):
        room = tree.tightest(size)
        if room is None:
            own, room, used = used, capacity, used + 1
        else:
            own = open_with[room].pop()
            tree.add(room, -1)
        sequence[i], offset[i] = own, capacity - room
        if room > size:
            open_with[room - size].append(own)
            tree.add(room - size, 1)
    return sequence, offset


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's pieces with their checksums; ``place`` tells rows with equal ids apart."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, place = worker_tokenizer(tokenizer_path), TaskContext.get().partitionId() << 36
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.texts(batch.column(1))):
                raw, count = np.append(ids, np.uint32(end_id)).astype("<u4"), len(ids) + 1
                # Only the first piece may be shorter than a sequence.
                stops = range((count - 1) % capacity + 1, count + 1, capacity)
                for piece, stop in enumerate(stops):
                    start = stop - capacity if piece else 0
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(raw[start:stop].tobytes()), place))
                    place += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    return docs.select(docs[id_col].cast("long"), docs[text_col]).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, place long"
    )


def pack_best_fit(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                  capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Lay every document into as few sequences of at most ``capacity`` tokens as best fit finds, one row per piece.

    A document is its text's token ids and then ``end_id``; a null or empty text is ``end_id`` alone. Only
    documents longer than a sequence are cut, from their end backwards, so the first piece may be shorter.
    Returns ``doc_id``, ``piece`` from 0, ``start`` and ``length`` within the document, ``ids_crc32`` of the
    little-endian 32-bit ids, ``sequence_id`` and ``offset`` within the sequence. Repeated rows are packed
    each; null ids stay null. An empty table gives no pieces.
    """
    pieces = materialize(tokenised_pieces(docs, tokenizer_path, id_col, text_col, capacity, end_id), "pieces")
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "place"], ascending=[False, True])
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=(int(group["group"].iloc[0]) << 36) + sequence, offset=offset).drop(columns=["group", "place"])

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("place"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(
        pack, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
