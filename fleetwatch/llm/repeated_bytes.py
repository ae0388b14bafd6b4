"""Remove byte strings that an earlier document already holds, by suffix sorting.

A string of ``length`` bytes is repeated if it also starts in a document with a smaller id. To bring
equal strings together without sorting the whole corpus in one place, each string is represented by its
anchor: of all short runs of bytes inside it, the one with the smallest hash. Equal strings have equal
anchors. Only text around anchors that several documents share goes to the sort.

The sort has two stages. Suffixes smaller than their successors are sorted directly. The order of all
others follows from it: a scan over the buckets of first bytes puts each before or behind the rest by
the place of its successor. Common prefixes of neighbours then show which strings are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.text import WordHasher, text_slices

LENGTH = 50
#: Bytes in the run that serves as an anchor.
ANCHOR = 20
#: Bytes of text whose anchors meet in one task.
BUCKET_BYTES = 6 << 20
#: Place of the byte position in a sliding minimum; the bits above are hash.
POSITION_BITS = 30
NO_ID = (1 << 63) - 1


def string_anchors(data: np.ndarray, offsets: np.ndarray, length: int, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each string of ``length`` bytes within one text: its start and its anchor's position; and the hash of every short run."""
    width = length - ANCHOR + 1
    if len(data) < length:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    hashes = hasher.grams(data, ANCHOR)
    low = (hashes >> np.uint64(POSITION_BITS) << np.uint64(POSITION_BITS)) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        low = np.minimum(low[: len(low) - step], low[step:])
        span += step
    inside = np.ones(len(data) + 1, dtype=bool)
    for end in offsets[1:]:
        inside[max(0, end - length + 1) : end] = False
    starts = np.flatnonzero(inside[: len(low)])
    return starts, (low[starts] & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64), hashes


def sort_suffixes(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The ``wanted`` positions of ``text`` in the order of their suffixes, as far as the first ``depth`` bytes tell.

    ``text`` is followed by at least ``depth`` + 8 bytes that no wanted suffix starts in.
    """
    n = len(text)
    ends = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    after = text[np.minimum(ends + 1, n - 1)]
    # A suffix is smaller than its successor if the first byte that differs from its own is larger.
    rising = np.repeat(after, np.diff(np.concatenate([[-1], ends]))) > text
    # The others need their successors' places, up to the next rising suffix.
    needed = np.zeros(n, dtype=bool)
    needed[wanted] = True
    left = wanted[~rising[wanted]]
    while len(left):
        left = left[left + 1 < n] + 1
        left = left[~needed[left]]
        needed[left] = True
        left = left[~rising[left]]
    direct = _sort_directly(text, np.flatnonzero(needed & rising), depth)
    first = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    falling_end = np.flatnonzero(needed & ~rising & (np.arange(n) == n - 1))
    if len(falling_end):
        waiting[text[-1]].append(falling_end)
    out = []
    for byte in range(256):
        part = np.concatenate(waiting[byte]) if waiting[byte] else np.empty(0, dtype=np.int64)
        bucket = []
        while len(part):
            bucket.append(part)
            part = part[part > 0] - 1
            part = part[(text[part] == byte) & needed[part]]
        bucket.append(direct[first[byte] : first[byte + 1]])
        bucket = np.concatenate(bucket)
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[needed[before] & (text[before] > byte)]
        before = before[np.argsort(text[before], kind="stable")]
        bytes_there, at = np.unique(text[before], return_index=True)
        for value, places in zip(bytes_there, np.split(before, at[1:])):
            waiting[value].append(places)
    order = np.concatenate(out)
    keep = np.zeros(n, dtype=bool)
    keep[wanted] = True
    return order[keep[order]]


def _keys(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on, as numbers that sort like them."""
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(text), dtype=">u8", buffer=padded, strides=(1,)).astype(np.uint64)


def _sort_directly(text: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    keys = _keys(text)
    places = places[np.argsort(keys[places], kind="stable")]
    key = keys[places]
    new = np.concatenate([[True], key[1:] != key[:-1]]) if len(key) else np.empty(0, dtype=bool)
    for at in range(8, depth, 8):
        # Only suffixes that tie so far are looked at again.
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(tied):
            break
        group = np.cumsum(new)[tied]
        key = keys[np.minimum(places[tied] + at, len(text) - 1)]
        order = np.lexsort((key, group))
        places[tied] = places[tied][order]
        key = key[order]
        new[tied[1:]] |= (key[1:] != key[:-1]) | (group[1:] != group[:-1])
    return places


def repeated_strings(text: np.ndarray, sizes: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """Starts of the strings that a piece with a smaller owner holds too; ``text`` is all pieces in a row."""
    ends = np.cumsum(sizes)
    piece = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    wanted = np.flatnonzero(np.arange(len(text)) + length <= ends[piece])
    padded = np.concatenate([text, np.zeros(length + 16, dtype=np.uint8)])
    order = sort_suffixes(padded, wanted, length)
    if not len(order):
        return order
    keys, equal = _keys(padded), np.ones(len(order) - 1, dtype=bool)
    for at in [*range(0, length - 8, 8), length - 8]:
        equal &= keys[order[1:] + at] == keys[order[:-1] + at]
    runs = np.flatnonzero(np.concatenate([[True], ~equal]))
    owner = owners[piece[order]]
    least = np.repeat(np.minimum.reduceat(owner, runs), np.diff(np.append(runs, len(order))))
    return np.sort(order[least < owner])


def covered_pieces(text: np.ndarray, begin: np.ndarray, end: np.ndarray, ids: np.ndarray, hasher: WordHasher) -> np.ndarray:
    """Which pieces another one with a smaller id equals, so that all their strings are repeated."""
    piece = hasher.spans(text, begin, end)
    order = np.lexsort((ids, piece))
    covered = np.zeros(len(order), dtype=bool)
    if len(order):
        run = np.flatnonzero(np.concatenate([[True], piece[order][1:] != piece[order][:-1]]))
        covered[order] = ids[order] > np.repeat(ids[order][run], np.diff(np.append(run, len(order))))
    return covered


def _gather(text: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of all pieces in a row."""
    return text[np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())]


def _split(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket, with the bytes of its values in every column."""
    order = np.argsort(bucket, kind="stable")
    there, at = np.unique(bucket[order], return_index=True)
    parts = {name: [x.tobytes() for x in np.split(values[order], at[1:])] if len(there) else [] for name, values in columns.items()}
    return pa.RecordBatch.from_pydict({"bucket": pa.array(there.astype(np.int64)), **{k: pa.array(v, pa.binary()) for k, v in parts.items()}})


def _for_owners(owner: np.ndarray, entries: np.ndarray, parts: int) -> pd.DataFrame:
    """Entries dealt by their owners' keys: one row for each part, not for each owner."""
    part = owner.view(np.uint64) % np.uint64(parts)
    order = np.lexsort((owner, part))
    there, at = np.unique(part[order], return_index=True)
    cut = lambda x: [y.tobytes() for y in np.split(x[order], at[1:])] if len(there) else []
    return pd.DataFrame({"part": there.astype(np.int64), "owners": cut(owner), "entries": cut(entries)})


def _by_owner(dealt: DataFrame, kind: str, width: int) -> DataFrame:
    """(key, entries): all entries of each owner, as bytes of ``width`` values."""

    def gather(pdf: pd.DataFrame) -> pd.DataFrame:
        owner = np.frombuffer(b"".join(pdf["owners"]), dtype=np.int64)
        entries = np.frombuffer(b"".join(pdf["entries"]), dtype=kind).reshape(-1, width)
        order = np.argsort(owner, kind="stable")
        key, at = np.unique(owner[order], return_index=True)
        return pd.DataFrame({"key": key, "entries": [x.tobytes() for x in np.split(entries[order], at[1:])] if len(key) else []})

    return dealt.groupBy("part").applyInPandas(gather, "key long, entries binary")


def shared_anchors(rows: DataFrame, length: int, buckets: int) -> DataFrame:
    """(key, anchors): for each row, the anchors it has in common with another row."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for row, data, offsets in text_slices(batch.column(1)):
                _, at, hashes = string_anchors(data, offsets, length, hasher)
                at = at[np.concatenate([[True], at[1:] != at[:-1]])] if len(at) else at
                value, owner = hashes[at], keys[row + np.searchsorted(offsets, at, side="right") - 1]
                order = np.argsort(value, kind="stable")
                value, owner = value[order], owner[order]
                run = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])) if len(value) else at
                size = np.diff(np.append(run, len(value)))
                # An anchor that several rows of this slice have is known to be shared; others only need to hear of it once.
                many = np.repeat(np.minimum.reduceat(owner, run) != np.maximum.reduceat(owner, run), size) if len(run) else np.empty(0, dtype=bool)
                sent = np.zeros(len(value), dtype=bool)
                sent[run] = True
                sent |= ~many
                for held, known in ((sent, 0), (many, 1)):
                    if held.any():
                        part = _split(value[held] % np.uint64(buckets), anchors=(value[held] >> np.uint64(32)).astype("<u4"), owners=owner[held])
                        yield part.append_column("known", pa.array([known] * len(part), pa.int32()))

    def share(pdf: pd.DataFrame) -> pd.DataFrame:
        join = lambda rows: (np.frombuffer(b"".join(rows["anchors"]), dtype="<u4"), np.frombuffer(b"".join(rows["owners"]), dtype=np.int64))
        (value, owner), (value_known, owner_known) = join(pdf[pdf["known"] == 0]), join(pdf[pdf["known"] == 1])
        order = np.argsort(value, kind="stable")
        value, owner = value[order], owner[order]
        if len(value):
            run = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
            many = np.repeat(np.minimum.reduceat(owner, run) != np.maximum.reduceat(owner, run), np.diff(np.append(run, len(value))))
            value, owner = value[many | np.isin(value, value_known)], owner[many | np.isin(value, value_known)]
        return _for_owners(np.concatenate([owner, owner_known]), np.concatenate([value, value_known]), buckets)

    dealt = rows.select("key", "text").mapInArrow(deal, "bucket long, anchors binary, owners binary, known int")
    found = dealt.groupBy("bucket").applyInPandas(share, "part long, owners binary, entries binary")
    return _by_owner(found, "<u4", 1).withColumnRenamed("entries", "anchors")


def repeated_spans(rows: DataFrame, length: int, buckets: int) -> DataFrame:
    """(key, starts): for each row with shared anchors, starts of the strings that a smaller id holds too."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, codec = WordHasher(), pa.Codec("zstd", 3)
        for batch in batches:
            keys, ids, shared = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
            for row, data, offsets in text_slices(batch.column(2)):
                start, anchor, hashes = string_anchors(data, offsets, length, hasher)
                if not len(start):
                    continue
                first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
                begin, end = start[first], start[np.append(first[1:], len(start)) - 1] + length
                value = hashes[anchor[first]]
                text = np.searchsorted(offsets, begin, side="right") - 1
                held = np.zeros(len(first), dtype=bool)
                for own, a, b in zip(range(len(offsets) - 1), np.searchsorted(text, np.arange(len(offsets) - 1)), np.searchsorted(text, np.arange(1, len(offsets)))):
                    known = np.frombuffer(shared[row + own].as_buffer(), dtype="<u4")
                    held[a:b] = np.isin((value[a:b] >> np.uint64(32)).astype(np.uint32), known)
                begin, end, value, text = begin[held], end[held], value[held], text[held]
                key, doc, at = keys[row + text], ids[row + text], begin - offsets[text]
                # Of equal pieces in this slice, only that with the smallest id has to look further.
                covered = covered_pieces(data, begin, end, doc, hasher)
                for chosen, known in ((np.flatnonzero(~covered), 0), (np.flatnonzero(covered), 1)):
                    if not len(chosen):
                        continue
                    bucket = (value[chosen] % np.uint64(buckets)).astype(np.int64)
                    chosen = chosen[np.argsort(bucket, kind="stable")]
                    there, cuts = np.unique(np.sort(bucket), return_index=True)
                    size = end - begin
                    out = {"bucket": there, "known": np.full(len(there), known, dtype=np.int32), "pieces": [], "sizes": [], "keys": [], "ids": [], "at": []}
                    for part in np.split(chosen, cuts[1:]):
                        out["pieces"].append(b"" if known else codec.compress(_gather(data, begin[part], size[part]).tobytes(), asbytes=True))
                        for name, values in (("sizes", size.astype("<u2")), ("keys", key), ("ids", doc), ("at", at.astype("<i4"))):
                            out[name].append(values[part].tobytes())
                    yield pa.RecordBatch.from_pydict(out)

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        join = lambda rows, name, kind: np.frombuffer(b"".join(rows[name]), dtype=kind)
        keys, starts, ends, codec = [], [], [], pa.Codec("zstd")
        for known, part in pdf.groupby("known"):
            size, key, at = join(part, "sizes", "<u2").astype(np.int64), join(part, "keys", np.int64), join(part, "at", "<i4").astype(np.int64)
            if known:
                keys, starts, ends = [*keys, key], [*starts, at], [*ends, at + size]
                continue
            texts = [codec.decompress(x, int(np.frombuffer(n, dtype="<u2").sum()), asbytes=True) for x, n in zip(part["pieces"], part["sizes"])]
            text, ids, before = np.frombuffer(b"".join(texts), dtype=np.uint8), join(part, "ids", np.int64), np.cumsum(size) - size
            covered = covered_pieces(text, before, before + size, ids, WordHasher())
            keys, starts, ends = [*keys, key[covered]], [*starts, at[covered]], [*ends, (at + size)[covered]]
            text, size, key, at, ids = _gather(text, before[~covered], size[~covered]), size[~covered], key[~covered], at[~covered], ids[~covered]
            found = repeated_strings(text, size, ids, length)
            before = np.cumsum(size) - size
            piece = np.searchsorted(before, found, side="right") - 1
            begin = at[piece] + found - before[piece]
            edge = np.concatenate([[True], (piece[1:] != piece[:-1]) | (np.diff(begin) > 1)]) if len(found) else np.empty(0, dtype=bool)
            last = np.append(edge[1:], True) if len(found) else edge
            keys, starts, ends = [*keys, key[piece[edge]]], [*starts, begin[edge]], [*ends, begin[last] + length]
        key, spans = np.concatenate(keys), np.stack([np.concatenate(starts), np.concatenate(ends)], axis=1)
        return _for_owners(key, spans, buckets)

    schema = "bucket long, known int, pieces binary, sizes binary, keys binary, ids binary, at binary"
    dealt = rows.select("key", "id", "text", "anchors").mapInArrow(cut, schema)
    found = dealt.groupBy("bucket").applyInPandas(search, "part long, owners binary, entries binary")
    return _by_owner(found, "<i8", 2).withColumnRenamed("entries", "spans")


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes which also starts in a document with a smaller id.

    Strings are judged on the texts as given, and never span two documents. Returns ``doc_id``,
    ``n_bytes`` before, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept`` (the bytes left) and
    ``kept_sha256`` (lower-case hex). Null texts are empty. Rows with equal ids don't count as smaller than each
    other; a null id is larger than all. An empty table gives an empty result.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("id", "text"))
    buckets = max(1, -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES))
    # Both joins are part of one plan and need the same columns, so the texts are shuffled once.
    spans = repeated_spans(rows.join(shared_anchors(rows, length, buckets).hint("merge"), "key"), length, buckets).hint("merge")

    def strip(texts: pa.Array, spans: pa.Array) -> pa.Array:
        removed, runs, kept, digests = [], [], [], []
        for row, data, offsets in text_slices(texts):
            for k in range(len(offsets) - 1):
                own = data[offsets[k] : offsets[k + 1]]
                edges = np.zeros(len(own) + 1, dtype=np.int32)
                start, end = np.frombuffer(spans[row + k].as_py() or b"", dtype="<i8").reshape(-1, 2).T
                np.add.at(edges, start, 1)
                np.add.at(edges, end, -1)
                gone = np.cumsum(edges) > 0
                runs.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()))
                left = own[~gone[:-1]].tobytes()
                removed.append(len(own) - len(left))
                kept.append(left)
                digests.append(hashlib.sha256(left).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary()), pa.array(digests, pa.string())],
            names=["n_removed", "n_spans", "kept", "kept_sha256"],
        )

    stripped = F.arrow_udf(strip, "n_removed long, n_spans long, kept binary, kept_sha256 string")
    doc_id = F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id")
    found = rows.join(spans, "key", "left").select(doc_id, F.octet_length("text").cast("long").alias("n_bytes"), stripped("text", "spans").alias("out"))
    return found.select("doc_id", "n_bytes", "out.*")
