"""Isolation Forest (Liu, Ting and Zhou, ICDM 2008) in NumPy.

These helpers run inside grouped pandas functions: Spark partitions the
devices, and each call grows or walks the trees of one device.  All trees of
a forest are grown together, one depth level at a time, so the Python work
per device is a few dozen array operations regardless of the tree count.

Trees are grown in heap numbering (root 1, children of ``i`` at ``2i`` and
``2i + 1``) and stored as a compact list of the nodes that exist, trees one
after another: ``feature`` (-1 for a leaf), ``value`` (the split, with
``x <= split`` going left, or for a leaf its path length
``depth + c(leaf size)`` in integer millionths), ``left`` (list position of
the left child; the right child follows it) and ``roots`` (list position of
each tree's root).  Summing integer path lengths makes a row's total path
independent of the summation order, so scores and labels are exactly
repeatable.

Random choices come from a generator seeded only by the forest seed, so every
device's forest uses the same draws, however devices are spread over tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Euler–Mascheroni constant, used in the average path length c(m).
EULER_GAMMA = 0.5772156649015329
MICRO = 1_000_000
#: Marks heap numbers that no node has.
NO_NODE = -2


def average_path_length(m) -> np.ndarray:
    """c(m): mean depth of an unsuccessful search in a binary search tree of m keys."""
    m = np.asarray(m, dtype=np.float64)
    out = np.zeros_like(m)
    out = np.where(m == 2, 1.0, out)
    big = m > 2
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


def max_depth(sample_size: int) -> int:
    """Depth limit ceil(log2(sample size)), at least 1."""
    return max(1, int(math.ceil(math.log2(max(sample_size, 2)))))


@lru_cache(maxsize=8)
def _draws(seed: int, n_trees: int, n_nodes: int):
    """The random numbers of a forest; all forests of a task share them, so they are drawn once."""
    rng = np.random.default_rng(seed)
    per_node = rng.random((n_trees, n_nodes, 2))
    offsets = rng.random(n_trees)
    return per_node[:, :, 0].ravel(), per_node[:, :, 1].ravel(), offsets


def grow_forest(X: np.ndarray, n_trees: int, max_samples: int, seed: int, start: np.ndarray | None = None):
    """Grow ``n_trees`` isolation trees on the rows of ``X`` (already in sample order).

    ``X`` holds the device's candidate rows ordered by their sampling hash.
    Each tree takes ``psi = min(max_samples, len(X))`` consecutive rows,
    wrapping round, from a drawn offset or from its place in ``start``: a draw
    without replacement, since the order itself is a seeded pseudo-random
    permutation.

    Returns ``(psi, depth, Forest)``.
    """
    m, n_features = X.shape
    psi = min(max_samples, m)
    depth = max_depth(psi)
    width = 2 ** (depth + 1)
    u_feature, u_split, offsets = _draws(seed, n_trees, width)

    if start is None:
        start = np.floor(m * offsets).astype(np.int64)
    # The rows of a node always lie side by side, nodes in the order of ``nodes``.
    rows = ((start[:, None] + np.arange(psi)[None, :]) % m).ravel()
    if m > rows.size:
        X, rows, m = X[rows], np.arange(rows.size), rows.size
    columns = np.ascontiguousarray(X.T)
    # Values are compared by their ranks: these take a quarter of the room, so that they stay in the processor's cache.
    levels, ranks = zip(*[np.unique(column, return_inverse=True) for column in columns])
    ranks = [rank.astype(np.min_scalar_type(m)) for rank in ranks]
    values, level_starts = np.concatenate(levels), np.cumsum([0, *[len(level) for level in levels[:-1]]])
    columns = columns.ravel()
    counts = np.full(n_trees, psi, dtype=np.int64)
    nodes = np.arange(n_trees, dtype=np.int64) * width + 1  # tree * width + heap number

    feature = np.full(n_trees * width, NO_NODE, dtype=np.int8)
    value = np.zeros(n_trees * width, dtype=np.float64)
    paths = average_path_length(np.arange(psi + 1))

    for level in range(depth + 1):
        inner = np.zeros(nodes.size, dtype=bool)
        if level < depth:
            first = np.cumsum(counts) - counts
            taken = [rank.take(rows) for rank in ranks]
            lo = np.stack([np.minimum.reduceat(x, first) for x in taken])
            hi = np.stack([np.maximum.reduceat(x, first) for x in taken])
            splittable = hi > lo
            n_split = splittable.sum(axis=0)
            inner = n_split > 0
        leaf = ~inner
        feature[nodes[leaf]] = -1
        value[nodes[leaf]] = np.rint((level + paths[counts[leaf]]) * MICRO)
        if not inner.any():
            break

        at = np.flatnonzero(inner)
        rows = rows[np.repeat(inner, counts)]
        counts, nodes = counts[at], nodes[at]
        choice = np.floor(u_feature[nodes] * n_split[at]).astype(np.int64)
        # The feature with ``choice`` splittable ones before it.
        chosen = (np.cumsum(splittable.take(at, axis=1), axis=0) <= choice).sum(axis=0)
        lo_f, hi_f = [values[level_starts[chosen] + end[chosen, at]] for end in (lo, hi)]
        cut = lo_f + u_split[nodes] * (hi_f - lo_f)
        cut = np.where(cut >= hi_f, lo_f, cut)
        feature[nodes], value[nodes] = chosen, cut

        # All left children come first, then all right ones.
        right = columns.take(rows + np.repeat(chosen * m, counts)) > np.repeat(cut, counts)
        n_right = np.add.reduceat(right, np.cumsum(counts) - counts, dtype=np.int64)
        rows = np.concatenate([rows[~right], rows[right]])
        counts = np.concatenate([counts - n_right, n_right])
        child = nodes + nodes % width  # the tree's part stays, the heap number doubles
        nodes = np.concatenate([child, child + 1])

    return psi, depth, _compact(feature, value, n_trees, width)


@dataclass
class Forest:
    """The nodes of all trees of one forest, in list form (see the module text)."""

    feature: np.ndarray  # int8
    value: np.ndarray  # float64
    left: np.ndarray  # int32
    roots: np.ndarray  # int32


def _compact(feature, value, n_trees, width) -> Forest:
    at = np.flatnonzero(feature != NO_NODE)  # sorted by tree, then heap number
    roots = np.searchsorted(at, np.arange(n_trees) * width + 1).astype(np.int32)
    feature = feature[at]
    return Forest(feature, value[at], left_children(feature, roots), roots)


def packed(forest: Forest) -> dict[str, object]:
    """The forest as a few byte strings: one byte a node, eight more a split, four a leaf; for storing and sending."""
    inner = forest.feature >= 0
    return {
        "feature": forest.feature.astype(np.int8).tobytes(),
        "value": forest.value[inner].astype("<f8").tobytes(),
        "path": forest.value[~inner].astype("<i4").tobytes(),
        "roots": forest.roots,
    }


def unpacked(feature: bytes, value: bytes, path: bytes, roots) -> Forest:
    """The forest that ``packed`` gave as these parts."""
    feature, roots = np.frombuffer(feature, dtype=np.int8), np.asarray(roots, dtype=np.int32)
    inner = feature >= 0
    values = np.empty(feature.size, dtype=np.float64)
    values[inner], values[~inner] = np.frombuffer(value, dtype="<f8"), np.frombuffer(path, dtype="<i4")
    return Forest(feature, values, left_children(feature, roots), roots)


def left_children(feature: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """List position of each node's left child, -1 for leaves.

    Within a tree the nodes stand level by level, so the children of its k-th inner node are the k-th pair after the root.
    """
    inner = feature >= 0
    before = np.cumsum(inner) - inner
    sizes = np.diff(np.append(roots, feature.size))
    left = np.repeat(roots + 1 - 2 * before[roots], sizes) + 2 * before
    return np.where(inner, left, -1).astype(np.int32)


def path_totals(X: np.ndarray, forest: Forest, depth: int, chunk: int = 128) -> np.ndarray:
    """Total path length (integer millionths, summed over trees) of each row of ``X``.

    A leaf leads back to itself, so all rows take the same number of steps.  Chunks are small enough for the
    processor's cache.
    """
    leaf = forest.feature < 0
    feature = np.where(leaf, 0, forest.feature).astype(np.int64)
    split = np.where(leaf, np.inf, forest.value)
    left = np.where(leaf, np.arange(leaf.size), forest.left).astype(np.int64)
    paths = np.where(leaf, forest.value, 0).astype(np.int64)
    roots = forest.roots.astype(np.int64)[:, None]
    out = np.empty(X.shape[0], dtype=np.int64)
    for lo in range(0, X.shape[0], chunk):
        xs = X[lo : lo + chunk]
        n, n_features = xs.shape
        flat = np.ascontiguousarray(xs).ravel()
        row = np.arange(n)[None, :] * n_features
        node = np.repeat(roots, n, axis=1)
        # Written in place: new arrays for each step would take longer than the steps. All positions are valid.
        at, x, cut, right = np.empty_like(node), np.empty(node.shape), np.empty(node.shape), np.empty(node.shape, dtype=bool)
        for _ in range(depth):
            feature.take(node, out=at, mode="clip")
            at += row
            flat.take(at, out=x, mode="clip")
            split.take(node, out=cut, mode="clip")
            np.greater(x, cut, out=right)
            left.take(node, out=at, mode="clip")
            np.add(at, right, out=node)
        out[lo : lo + chunk] = paths.take(node).sum(axis=0)
    return out
