"""Nearest neighbours of many queries by a forest of hash prefixes.

Every tree gives each vector a string of 64 bits, the sides of 64 random planes on which it lies, and
keeps the strings sorted. Vectors that share a long prefix with the query are likely near it. All trees
are read from the longest prefixes upwards together until enough candidates are found; these are then
ranked by their true distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 16
BITS = 64
#: Vectors in one forest, and queries answered by it at once.
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 2048
#: Share of a block that is looked at before ascending ends, counted over all trees together.
CANDIDATE_SHARE = 1.5
SEED = 17


class PrefixForest:
    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = SEED):
        self.vectors, self.centre = vectors, vectors.mean(axis=0)
        self.planes = np.random.default_rng(seed).normal(size=(trees, vectors.shape[1], BITS))
        self.order, self.strings = [], []
        for strings in self.hash(vectors):
            order = np.argsort(strings, kind="stable")
            self.order.append(order)
            self.strings.append(strings[order])

    def hash(self, vectors: np.ndarray) -> list[np.ndarray]:
        sides = [(vectors - self.centre) @ planes > 0 for planes in self.planes]
        return [np.packbits(s, axis=1).view(">u8").ravel().astype(np.uint64) for s in sides]

    def candidates(self, queries: np.ndarray, wanted: int, asking: np.ndarray, ids: np.ndarray, k: int):
        """For each query, the vectors under the longest common prefix at which all trees hold ``wanted`` entries
        and at least ``k`` different vectors besides those of the query's own id, one of ``asking``.

        At prefix length 0 each tree holds every vector, so fewer means all of them.
        """
        hashes = self.hash(queries)
        low = np.zeros((BITS + 1, len(hashes), len(queries)), dtype=np.int64)
        high = np.full_like(low, len(self.vectors))
        for length in range(1, BITS + 1):
            rest = np.uint64((1 << (BITS - length)) - 1)
            for tree, (strings, own) in enumerate(zip(self.strings, hashes)):
                low[length, tree] = np.searchsorted(strings, own & ~rest, side="left")
                high[length, tree] = np.searchsorted(strings, own | rest, side="right")
        enough = (high - low).sum(axis=1) >= wanted
        depth = BITS - np.argmax(enough[::-1], axis=0)
        depth[~enough.any(axis=0)] = 0
        for query, length in enumerate(depth):
            while True:
                ranges = zip(self.order, low[length, :, query], high[length, :, query])
                near = np.unique(np.concatenate([order[a:b] for order, a, b in ranges]))
                near = near[ids[near] != asking[query]]
                if len(near) >= k or length == 0:
                    break
                length -= 1
            yield near


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector isn't null, empty or zero and holds finite numbers only."""
    value = F.col(vector_col)
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.where(value.isNotNull() & ~F.exists(value, bad) & F.exists(value, lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
            trees: int = TREES, share: float = CANDIDATE_SHARE) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``, by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance in double precision;
    ties go to the smaller id. A query never finds its own id. Vectors that are null, zero or hold nulls
    or non-finite numbers take no part; neither do rows without an id or vectors of another length than
    the query. Repeated rows are found once each. With fewer candidates than ``k``, all are returned.

    Every vector is in the forest of one block, and each block of queries visits all forests: the work
    is queries times vectors, in pieces of bounded size.
    """
    rows = usable(vectors, vector_col).select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    asked = usable(queries, vector_col).select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    rows, asked = rows.where("vec_id is not null"), asked.where("vec_id is not null")
    blocks = max(1, -(-rows.count() // BLOCK_VECTORS))
    groups = max(1, -(-asked.count() // BLOCK_QUERIES))
    deal = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    index = rows.withColumn("block", deal(blocks, 1)).withColumn("asking", every(groups))
    asked = asked.withColumn("asking", deal(groups, 2)).withColumn("block", every(blocks))

    def search(own: pd.DataFrame, ask: pd.DataFrame) -> pd.DataFrame:
        found = []
        for width, part in own.groupby(own["vector"].map(len)) if len(ask) else ():
            part, some = part.sort_values("vec_id"), ask[ask["vector"].map(len) == width]
            if not len(some):
                continue
            ids, points, wanted = part["vec_id"].to_numpy(), np.stack(part["vector"]), np.stack(some["vector"])
            forest = PrefixForest(points, trees)
            asking = some["vec_id"].to_numpy()
            for query_id, query, near in zip(asking, wanted, forest.candidates(wanted, int(share * len(points)), asking, ids, k)):
                distance = np.sqrt(((points[near] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], distance))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": distance[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = index.groupBy("block", "asking").cogroup(asked.groupBy("block", "asking")).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
