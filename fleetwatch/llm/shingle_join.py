"""Near duplicates by the Jaccard similarity of word shingles, with no link lost.

1. Shingles are hashed into groups. Two linked documents differ in few shingles, so with more groups
   than that, several groups are equal in both. Each document sets aside that many less one of its
   groups, those that most documents share; candidates share one of the others. Passages that many
   documents quote thus don't tie them together.
2. Candidates that hang together form a cluster. In each, the numbers of shingles per group are points
   in a packed R-tree; the summed minima of two points or boxes bound the overlap of what they hold.
3. Pairs that pass the bound are verified on the shingles themselves.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.config import materialize
from fleetwatch.llm.components import connected_components
from fleetwatch.llm.text import BASE, LOWER, WordHasher, mix, text_slices, word_spans

WORDS = 5
PERCENT = 80
#: Ratio of the largest to the smallest set in one size band.
BAND = 1.3
#: Group values compared in one task, and documents of one cluster in one search.
BUCKET_VALUES = 1_000_000
SEARCH_DOCS = 4_000
DIMENSIONS = 64
FANOUT = 32
#: More than there are size bands.
MOST_BANDS = 128


class Shingler:
    """Sets of hashed word shingles: sorted distinct 64-bit values."""

    def __init__(self, words: int):
        self.words, self.hasher = words, WordHasher()
        self.factors = mix(np.arange(1, words + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)

    def sets(self, column: pa.Array) -> Iterator[np.ndarray]:
        """One set for each text; A-Z is lower-cased. A text of fewer words is one shingle; without words, none."""
        for _, data, offsets in text_slices(column, 1 << 20):
            data = LOWER[data]
            starts, ends, first = word_spans(data, offsets)
            words = self.hasher.spans(data, starts, ends)
            count = max(0, len(words) - self.words + 1)
            shingles = np.zeros(count, dtype=np.uint64)
            for k in range(self.words if count else 0):
                shingles += words[k : k + count] * self.factors[k]
            shingles = mix(shingles)
            for a, b in itertools.pairwise(first):
                if b - a >= self.words:
                    own = np.sort(shingles[a : b - self.words + 1])
                    yield own[np.concatenate([[True], own[1:] != own[:-1]])]
                else:
                    yield mix((words[a:b] * self.factors[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)) if b > a else words[:0]


def size_bands(percent: int) -> list[tuple[int, int, int, int]]:
    """(smallest size, largest size, groups, groups to set aside) for each band of the smaller document.

    Linked documents of a band have at least one more equal group than they may set aside.
    """
    out, low = [], 1
    while low < 1 << 31:
        top = max(low, math.ceil(low * BAND) - 1)
        differ = (100 - percent) * top // percent
        spare = (differ + 1) // 2
        out.append((low, top * 100 // percent, differ + 1 + spare, spare))
        low = top + 1
    return out


def group_values(own: np.ndarray, bands: list[tuple[int, int, int, int]], first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each group, and for each its band and how many groups the document may still set aside there.

    Groups are ranges of the hash, for each band that the document can meet partners in. Empty groups
    are equal in most documents, so they are the first to be set aside, unless there are too many.
    """
    values, spares = [], []
    band = int(np.searchsorted(first, len(own), side="right")) - 1
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(own ^ np.uint64(BASE)), dtype=np.uint64)])
    while band >= 0 and len(own) <= bands[band][1]:
        _, _, groups, spare = bands[band]
        edges = np.searchsorted(own, np.arange(1, groups, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // groups))
        edges = np.concatenate([[0], edges, [len(own)]])
        filled = edges[1:] > edges[:-1]
        spare -= groups - int(filled.sum())
        if spare < 0:
            filled[:], spare = True, 0
        place = np.arange(groups, dtype=np.uint64) + np.uint64(band << 32)
        values.append(mix(total[edges[1:]] - total[edges[:-1]] + mix(place + np.uint64(1)))[filled])
        spares.append(np.full(len(values[-1]), spare * MOST_BANDS + band, dtype=np.int32))
        band -= 1
    return np.concatenate(values), np.concatenate(spares)


def sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, n_shingles, leader, values, spares). Of equal sets in one task, only the first carries its group values."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, bands, leaders = Shingler(words), size_bands(percent), {}
        first = np.array([b[0] for b in bands])
        for batch in batches:
            size, leader, values, spares = [], [], [], []
            for doc_id, own in zip(batch.column(0).to_pylist(), shingler.sets(batch.column(1))):
                size.append(len(own))
                key = (len(own), int(own.sum(dtype=np.uint64)), int(mix(own).sum(dtype=np.uint64)))
                leads = len(own) > 0 and doc_id is not None and key not in leaders
                leader.append(doc_id if leads or not len(own) or doc_id is None else leaders[key])
                value, spare = None, None
                if leads:
                    leaders[key] = doc_id
                    value, spare = group_values(own, bands, first)
                    value = value.view(np.int64)
                values.append(value)
                spares.append(spare)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(leader, pa.int64()),
                 pa.array(values, pa.list_(pa.int64())), pa.array(spares, pa.list_(pa.int32()))],
                names=["id", "n_shingles", "leader", "values", "spares"],
            )

    return docs.mapInArrow(sketch, "id long, n_shingles long, leader long, values array<long>, spares array<int>")


def shared_groups(sketched: DataFrame) -> DataFrame:
    """(value, owner, spare, n) for each group that n documents share, n being at least 2."""
    values = sketched.where("values is not null").select("id", "values", "spares")
    buckets = max(1, -(-(values.agg(F.sum(F.size("values"))).first()[0] or 0) // BUCKET_VALUES))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            value = lists.flatten().to_numpy(zero_copy_only=False)
            owner = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False))
            bucket = (value.view(np.uint64) >> np.uint64(20)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            present, at = np.unique(bucket[order], return_index=True)
            cut = lambda x: pa.array([part.tobytes() for part in np.split(x[order], at[1:])] if len(at) else [], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(present.astype(np.int64)), cut(value), cut(owner), cut(batch.column(2).flatten().to_numpy(zero_copy_only=False))],
                names=["bucket", "vals", "owners", "spares"],
            )

    def share(pdf: pd.DataFrame) -> pd.DataFrame:
        value, owner, spare = (np.frombuffer(b"".join(pdf[c]), dtype=t) for c, t in (("vals", "<i8"), ("owners", "<i8"), ("spares", "<i4")))
        order = np.argsort(value, kind="stable")
        value = value[order]
        start = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]]))
        n = np.repeat(np.diff(np.append(start, len(value))), np.diff(np.append(start, len(value))))
        held = n > 1
        return pd.DataFrame({"value": value[held], "owner": owner[order[held]], "spare": spare[order[held]], "n": n[held]})

    dealt = values.mapInArrow(deal, "bucket long, vals binary, owners binary, spares binary")
    return dealt.groupBy("bucket").applyInPandas(share, "value long, owner long, spare int, n long")


def candidate_edges(sketched: DataFrame) -> DataFrame:
    """(a, b): each document with the smallest one that shares one of its groups not set aside.

    All documents set groups aside in the same order, so of the equal groups of two linked documents,
    the last in that order is kept by both.
    """
    band, spare = F.col("spare") % MOST_BANDS, F.floor(F.col("spare") / MOST_BANDS)
    order = Window.partitionBy("owner", band).orderBy(F.desc("n"), "value")
    kept = shared_groups(sketched).withColumn("place", F.row_number().over(order)).where(F.col("place") > spare)
    kept = materialize(kept.select("value", "owner"), "shared-groups")
    least = kept.groupBy("value").agg(F.min("owner").alias("b"))
    return kept.join(least, "value").where("owner != b").select(F.col("owner").alias("a"), "b")


class CountTree:
    """Packed R-tree over the numbers of shingles per hash range; the boxes keep their upper corner and smallest set."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets])
        shift = np.uint64(64 - DIMENSIONS.bit_length() + 1)
        self.counts = np.stack([np.bincount((s >> shift).astype(np.int64), minlength=DIMENSIONS) for s in sets]).astype(np.int32)
        self.levels = [(self.counts, self.size)]
        while len(self.levels[-1][0]) > 1:
            counts, size = self.levels[-1]
            starts = np.arange(0, len(counts), FANOUT)
            self.levels.append((np.maximum.reduceat(counts, starts), np.minimum.reduceat(size, starts)))

    def pairs(self, percent: int, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of entries may hold linked documents."""
        counts, size = self.levels[level]
        out = np.empty(len(a), dtype=bool)
        for at in range(0, len(a), 20_000):
            x, y = a[at : at + 20_000], b[at : at + 20_000]
            out[at : at + 20_000] = np.minimum(counts[x], counts[y]).sum(axis=1) * (100 + percent) >= percent * (size[x] + size[y])
        return out

    def leaf_pairs(self, percent: int) -> Iterator[tuple[int, int]]:
        """Pairs of leaves that may hold linked documents, nearest first."""
        a = b = np.zeros(1, dtype=np.int64)
        for level in range(len(self.levels) - 2, 0, -1):
            spread = np.arange(FANOUT)
            a, b = (np.repeat(a * FANOUT, FANOUT * FANOUT).reshape(-1, FANOUT, FANOUT) + spread[:, None]).ravel(), (
                np.repeat(b * FANOUT, FANOUT * FANOUT).reshape(-1, FANOUT, FANOUT) + spread).ravel()
            held = (a <= b) & (b < len(self.levels[level][0]))
            a, b = a[held], b[held]
            held = self.pairs(percent, level, a, b)
            a, b = a[held], b[held]
        order = np.argsort(b - a, kind="stable")
        yield from zip(a[order].tolist(), b[order].tolist())


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Verified links that connect all that is connected; ``sets`` hold at least one value each."""
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]).bit_length(), int(sets[i][0]), len(sets[i])))
    sets = [sets[i] for i in order]
    tree, root, links = CountTree(sets), np.arange(len(sets)), []
    for leaf_a, leaf_b in tree.leaf_pairs(percent):
        a, b = np.arange(leaf_a * FANOUT, min(len(sets), leaf_a * FANOUT + FANOUT)), np.arange(leaf_b * FANOUT, min(len(sets), leaf_b * FANOUT + FANOUT))
        apart = (root[a][:, None] != root[b]) & (a[:, None] < b)
        x, y = np.nonzero(apart)
        if not len(x):
            continue
        x, y = a[x], b[y]
        held = tree.pairs(percent, 0, x, y)
        for i, j in zip(x[held].tolist(), y[held].tolist()):
            if root[i] == root[j]:
                continue
            small, large = (sets[i], sets[j]) if len(sets[i]) < len(sets[j]) else (sets[j], sets[i])
            at = np.searchsorted(large, small)
            at[at == len(large)] = 0
            if int((large[at] == small).sum()) * (100 + percent) >= percent * (len(small) + len(large)):
                links.append((order[i], order[j]))
                root[root == root[j]] = root[i]
    return links


def shingle_components(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents connected by links, a link being a Jaccard similarity of at least ``percent``/100.

    Returns ``doc_id``, ``n_shingles`` (distinct word shingles) and ``component_id``, the smallest id reachable.
    Texts of fewer than ``words`` words are one shingle; null texts and those without words have none
    and link to nothing. Rows that share an id share its links and component; a row without an id links to nothing and
    has a null component. An empty table gives an empty result.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = materialize(sketches(own, words, percent), "sketches")
    clusters = materialize(connected_components(candidate_edges(sketched)), "clusters")
    parts = clusters.groupBy("component").agg(F.ceil(F.count("*") / SEARCH_DOCS).cast("int").alias("parts"))
    # A cluster too large for one task is searched in pairs of parts, which together hold every pair.
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    lower, upper = F.least("part", "other"), F.greatest("part", "other")
    dealt = clusters.join(parts, "component").withColumn("part", part).withColumn(
        "other", F.explode(F.expr("filter(sequence(0, parts - 1), x -> x != part or parts = 1)"))
    ).select("id", "component", lower.alias("low"), upper.alias("high"))

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id", kind="stable")
        ids, sets = pdf["id"].to_numpy(), list(Shingler(words).sets(pa.array(pdf["text"], pa.large_string())))
        held = [i for i, s in enumerate(sets) if len(s)]
        links = spanning_links([sets[i] for i in held], percent) if held else []
        return pd.DataFrame([(ids[held[i]], ids[held[j]]) for i, j in links], columns=["a", "b"])

    # Candidates are a good part of all documents: they meet their texts by a shuffle at any size.
    links = own.join(dealt.hint("merge"), "id").groupBy("component", "low", "high").applyInPandas(search, "a long, b long")
    found = connected_components(links).withColumnRenamed("id", "leader")
    labelled = sketched.drop("values", "spares").join(found, "leader", "left").withColumn("component", F.coalesce("component", "leader"))
    # A leader need not have the smallest id among the equal sets of its task.
    smallest = labelled.groupBy("component").agg(F.min("id").alias("component_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    return labelled.join(smallest, "component", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component_id", "component").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each connected group, the smallest id stays, with all its columns."""
    others = materialize(shingle_components(docs, words, percent, id_col, text_col).where("doc_id != component_id").select("doc_id"), "near-duplicates")
    return docs.join(others, docs[id_col].cast("long") == others["doc_id"], "left_anti")
