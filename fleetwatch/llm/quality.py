"""Text quality: word vectors by random indexing, pooled per document, and a small neural network.

Every word has a fixed sparse vector of a few ±1. A word's context vector sums those of its neighbours
all over the corpus; words share a table of fixed size, so what is kept doesn't grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.labelled import labelled_sample
from fleetwatch.llm.text import BLANK, WordHasher, text_slices, word_spans

DIMENSIONS = 64
TABLE_WORDS = 1 << 13
TABLE_BLOCKS = 16
TRAINING_DOCS = 20_000
HIDDEN = 32
#: Letters and digits form words, and so do other signs.
KINDS = np.where(BLANK, 0, 2).astype(np.uint8)
KINDS[48:58] = KINDS[65:91] = KINDS[97:123] = KINDS[128:] = 1


def _tokens(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's place in the table, the places of its +1 and -1, and the first word of each text."""
    starts, ends, first = word_spans(data, offsets, KINDS)
    hashes = hasher.spans(data, starts, ends)
    part = lambda shift, size: ((hashes >> np.uint64(shift)) % np.uint64(size)).astype(np.int64)
    return part(0, TABLE_WORDS), part(20, DIMENSIONS), part(40, DIMENSIONS), first


def context_table(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Context vectors of all words of ``docs``, scaled to length 1; (TABLE_WORDS, DIMENSIONS).

    Each task sends the sums of what it has read, which are whole numbers, so their order doesn't matter.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, hasher = np.zeros(TABLE_WORDS * DIMENSIONS, dtype=np.int64), WordHasher()
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                word, plus, minus, first = _tokens(data, offsets, hasher)
                text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                left = np.flatnonzero(text[1:] == text[:-1])
                for own, other in ((left, left + 1), (left + 1, left)):
                    row = word[own] * DIMENSIONS
                    table += np.bincount(row + plus[other], minlength=len(table)) - np.bincount(row + minus[other], minlength=len(table))
        parts = table.reshape(TABLE_BLOCKS, -1)
        yield pa.RecordBatch.from_pydict({"block": list(range(TABLE_BLOCKS)), "salt": [TaskContext.get().partitionId() % 256] * TABLE_BLOCKS,
                                          "sums": [p.astype("<i4").tobytes() for p in parts]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, keys = 0, None
        for pdf in batches:
            keys = pdf[["block", "salt"]].iloc[:1] if keys is None else keys
            for sums in pdf["sums"]:
                total = total + np.frombuffer(sums, dtype="<i4").astype(np.int64)
        yield keys.assign(sums=[np.clip(total, -(1 << 31), (1 << 31) - 1).astype("<i4").tobytes()])

    schema = "block long, salt long, sums binary"
    parts = docs.select(text_col).mapInArrow(gather, schema).groupBy("block", "salt").applyInPandas(add, schema)
    rows = sorted(parts.groupBy("block").applyInPandas(add, schema).collect(), key=lambda r: r.block)
    table = np.frombuffer(b"".join(bytes(r.sums) for r in rows), dtype="<i4") if rows else np.zeros(TABLE_WORDS * DIMENSIONS)
    table = table.reshape(TABLE_WORDS, DIMENSIONS).astype(np.float32)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)


def pool(column: pa.Array, table: np.ndarray) -> np.ndarray:
    """One row per text: means over its words of context vector, own vector and agreement of neighbours, and its length."""
    out, hasher = np.zeros((len(column), 3 * DIMENSIONS + 1), dtype=np.float32), WordHasher()
    for row, data, offsets in text_slices(column, 1 << 20):
        word, plus, minus, first = _tokens(data, offsets, hasher)
        count = np.diff(first)
        held = np.flatnonzero(count)
        text = np.repeat(np.arange(len(count)), count)
        cells = len(count) * DIMENSIONS
        own = np.bincount(text * DIMENSIONS + plus, minlength=cells) - np.bincount(text * DIMENSIONS + minus, minlength=cells)
        same = np.flatnonzero((plus[1:] == plus[:-1]) & (minus[1:] == minus[:-1]) & (text[1:] == text[:-1]))
        twice = np.bincount(text[same] * DIMENSIONS + plus[same], minlength=cells)
        part = out[row : row + len(count)]
        if len(held):
            part[held, :DIMENSIONS] = np.add.reduceat(table[word], first[held], axis=0)
        part[:, DIMENSIONS : 2 * DIMENSIONS] = own.reshape(-1, DIMENSIONS)
        part[:, 2 * DIMENSIONS : -1] = twice.reshape(-1, DIMENSIONS)
        part /= np.maximum(count, 1)[:, None]
        part[:, -1] = np.log1p(count) / 10
    return out


@dataclass
class QualityModel:
    """Context vectors and the network on top; scores are divided by the temperature before the logistic."""

    table: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def raw(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((pooled - self.centre) / self.scale @ w1 + b1, 0) @ w2 + b2

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(pooled) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, seed: int = 5, steps: int = 6000, batch: int = 64) -> list[np.ndarray]:
    """Weights of a two-layer network for the chance of label 1, by Adam on the cross-entropy."""
    rng = np.random.default_rng(seed)
    layers = [rng.normal(size=(x.shape[1], HIDDEN)) / np.sqrt(x.shape[1]), np.zeros(HIDDEN), rng.normal(size=HIDDEN) / np.sqrt(HIDDEN), np.zeros(1)]
    mean, square, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(-(-steps * batch // len(x))):
        for rows in np.array_split(rng.permutation(len(x)), -(-len(x) // batch)):
            w1, b1, w2, b2 = layers
            hidden = np.maximum(x[rows] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - y[rows]) / len(rows)
            back = error[:, None] * w2 * (hidden > 0)
            grads = [x[rows].T @ back + 1e-3 * w1, back.sum(axis=0), hidden.T @ error + 1e-3 * w2, error.sum(keepdims=True)]
            step += 1
            for k, grad in enumerate(grads):
                mean[k], square[k] = 0.9 * mean[k] + 0.1 * grad, 0.999 * square[k] + 0.001 * grad**2
                layers[k] = layers[k] - 0.002 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return layers


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
                most_docs: int = TRAINING_DOCS) -> QualityModel:
    """Learn word vectors from all of ``docs`` and the network from at most ``most_docs`` labelled ones.

    A fifth of the labelled documents isn't trained on; the temperature is the one that makes the
    scores of these most likely. With no or one-sided labels, every score is near that side's share.
    """
    table = context_table(docs, text_col)
    pooled = F.arrow_udf(lambda texts: pa.array(list(pool(texts, table)), pa.list_(pa.float32())), "array<float>")
    rows = labelled_sample(docs, labels, label_col, most_docs, id_col, text_col).select("label", pooled("text").alias("pooled"), F.xxhash64("text").alias("order")).toArrow()
    y = np.array(rows["label"].to_pylist(), dtype=float)
    x = np.array(rows["pooled"].to_pylist(), dtype=float).reshape(len(y), 3 * DIMENSIONS + 1)
    order = np.lexsort((y, rows["order"].to_numpy()))
    x, y = x[order], y[order]
    if len(set(y)) < 2:
        side = 0.0 if not len(y) else 3.0 * (2 * y[0] - 1)
        return QualityModel(table, np.zeros(x.shape[1]), np.ones(x.shape[1]), [np.zeros((x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([side])])
    aside = np.arange(len(y)) % 5 == 4
    centre, scale = x[~aside].mean(axis=0), x[~aside].std(axis=0) + 1e-3
    model = QualityModel(table, centre, scale, fit_network((x[~aside] - centre) / scale, y[~aside]))
    raw, side = model.raw(x[aside]), 2 * y[aside] - 1
    loss = {t: np.logaddexp(0, -side * raw / t).mean() for t in np.geomspace(0.25, 8, 41)} if aside.any() else {1.0: 0}
    model.temperature = float(min(loss, key=loss.get))
    return model


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text", least: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` (chance of good quality) and ``predicted`` (1 from a score of ``least``).

    Every whole text is read; null and empty texts have the pooled vector zero and a score like any
    other. One row comes back for each row, whatever its id; other columns are ignored.
    """
    score = F.arrow_udf(lambda texts: pa.array(model.score(pool(texts, model.table)).astype(float)), "double")
    return docs.select(F.col(id_col).alias("doc_id"), score(F.col(text_col)).alias("score")).withColumn("predicted", (F.col("score") >= least).cast("int"))
