"""Severity of toxic language by ordinal regression on a few telling words.

Grades are ordered: 0 is clean and higher is worse. One set of word weights serves all grades; each
grade has its own threshold. A document's severity is its expected grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import materialize
from fleetwatch.llm.labelled import labelled_sample
from fleetwatch.llm.text import LOWER, WordHasher, text_slices, word_spans

#: Labelled documents that the model is fitted on, and words it may use, at most.
TRAINING_DOCS = 20_000
MOST_WORDS = 1_000
GRADES = 3
#: Letters of ASCII, and all bytes of other scripts.
LETTERS = np.zeros(256, dtype=np.uint8)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = 1


@dataclass
class SeverityModel:
    """``words`` are sorted 64-bit hashes; P(grade >= k) is the logistic of weights · log(1 + counts) - thresholds[k - 1]."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, column: pa.Array) -> np.ndarray:
        text, place = find_words(column, self.words)
        found, count = np.unique(text * max(1, len(self.words)) + place, return_counts=True)
        text, place = np.divmod(found, max(1, len(self.words)))
        total = np.bincount(text, np.log1p(count) * self.weights[place], len(column))
        return 1 / (1 + np.exp(self.thresholds - total[:, None]))


def word_hashes(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, LETTERS)
    return hasher.spans(data, starts, ends), first


def find_words(column: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, place in ``words``) for each occurrence of the given words, whatever their case, in text order."""
    texts, places, hasher = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)], WordHasher()
    maybe = np.zeros(1 << 16, dtype=bool)
    maybe[words & np.uint64(0xFFFF)] = True
    for row, data, offsets in text_slices(column) if len(words) else ():
        hashes, first = word_hashes(data, offsets, hasher)
        at = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)])
        place = np.searchsorted(words, hashes[at])
        place[place == len(words)] = 0
        same = words[place] == hashes[at]
        texts.append(row + np.searchsorted(first, at[same], side="right") - 1)
        places.append(place[same])
    return np.concatenate(texts), np.concatenate(places)


def telling_words(sample: DataFrame, most: int) -> np.ndarray:
    """Words found in toxic documents far more often than chance allows, by the log-likelihood ratio."""

    @F.arrow_udf("array<long>")
    def distinct(texts: pa.Array) -> pa.Array:
        rows, hasher = [], WordHasher()
        for _, data, offsets in text_slices(texts):
            hashes, first = word_hashes(data, offsets, hasher)
            rows += [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:])]
        return pa.array(rows, pa.list_(pa.int64()))

    share = sample.agg(F.avg("label")).first()[0] or 0.0
    found = sample.select("label", F.explode(distinct("text")).alias("word")).groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
    found = materialize(found.where("toxic > 0"), "word-counts")
    term = lambda a, p: F.when(a > 0, a * F.log(a / (F.col("n") * F.lit(max(p, 1e-9))))).otherwise(0.0)
    ratio = 2 * (term(F.col("toxic"), share) + term(F.col("n") - F.col("toxic"), 1 - share))
    bar = 2 * np.log(max(2, found.count())) + 4
    rows = found.where(F.col("toxic") > F.col("n") * share).withColumn("ratio", ratio).where(F.col("ratio") > bar)
    return np.sort(np.array([r.word for r in rows.orderBy(F.desc("ratio"), "word").limit(most).collect()], dtype=np.int64).view(np.uint64))


def fit_thresholds(counts: np.ndarray, y: np.ndarray, weight: np.ndarray, top: int, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds of the cumulative-link model, by gradient ascent on the likelihood.

    Rows of word ``counts`` have grade ``y``, from 0 to ``top``, and stand for ``weight`` documents each.
    """
    x, weight = np.log1p(counts), weight / weight.sum()
    # The first threshold and the logarithms of the steps to the next ones keep the order.
    free = np.concatenate([np.zeros(x.shape[1]), [2.0], np.full(top - 1, -0.5)])
    mean, square = np.zeros_like(free), np.zeros_like(free)
    for step in range(1, steps + 1):
        w, first, gaps = free[: x.shape[1]], free[x.shape[1]], np.exp(free[x.shape[1] + 1 :])
        limits = first + np.concatenate([[0.0], np.cumsum(gaps)])
        above = np.column_stack([np.ones(len(x)), 1 / (1 + np.exp(np.clip(limits - (x @ w)[:, None], -30, 30))), np.zeros(len(x))])
        slope = above * (1 - above)
        rows = np.arange(len(x))
        chance = np.maximum(above[rows, y] - above[rows, y + 1], 1e-12)
        up, down = weight * slope[rows, y] / chance, weight * slope[rows, y + 1] / chance
        by_limit = np.bincount(y, -up, top + 2)[1 : top + 1] + np.bincount(y + 1, down, top + 2)[1 : top + 1]
        later = np.cumsum(by_limit[::-1])[::-1]
        grad = np.concatenate([x.T @ (up - down) - 1e-4 * w, later[:1], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        free = free + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return free[: x.shape[1]], free[x.shape[1]] + np.concatenate([[0.0], np.cumsum(np.exp(free[x.shape[1] + 1 :]))])


def fit_severity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text",
                 most_docs: int = TRAINING_DOCS, most_words: int = MOST_WORDS, grades: int = GRADES) -> SeverityModel:
    """Learn the telling words and their weights from at most ``most_docs`` labelled documents.

    Labels only say toxic or not. Toxic documents are graded by how many telling words they hold: equal
    shares of them get the grades from 1 to ``grades``. Without toxic examples, nothing is toxic.
    """
    sample = materialize(labelled_sample(docs, labels, label_col, most_docs, id_col, text_col), "labelled")
    words = telling_words(sample, most_words)

    @F.arrow_udf("array<int>")
    def places(texts: pa.Array) -> pa.Array:
        text, place = find_words(texts, words)
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), pa.array(place, pa.int32()))

    # Only what the few documents with such words hold comes to the driver; the others are counted.
    found = materialize(sample.select("label", places("text").alias("places")), "places")
    rows = found.where(F.size("places") > 0).toArrow()
    without = {r.label: r.n for r in found.where(F.size("places") == 0).groupBy("label").agg(F.count("*").alias("n")).collect()}
    label = rows["label"].to_numpy()
    if not (label == 1).any():
        return SeverityModel(words[:0], np.zeros(0), np.full(grades, 30.0))
    counts = np.stack([np.bincount(x, minlength=len(words)) for x in rows["places"].to_pylist()] + [np.zeros(len(words), dtype=int)] * 2)
    held = counts.sum(axis=1)
    label = np.append(label, [0, 1])
    cuts = np.quantile(held[:-2][label[:-2] == 1], np.arange(1, grades) / grades)
    grade = np.where(label == 1, 1 + np.searchsorted(cuts, held, side="left"), 0)
    weight = np.append(np.ones(len(rows)), [without.get(0, 0), without.get(1, 0)])
    return SeverityModel(words, *fit_thresholds(counts, grade, weight, grades))


def grade_chances(model: SeverityModel, text: Column) -> Column:
    """The chances that a text's grade is at least 1, 2, ..."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.at_least(texts)), pa.list_(pa.float64()))

    return F.arrow_udf(score, "array<double>")(text)


def severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``severity`` (expected grade), ``grade`` (most grades passed with a chance of a half) and ``toxic``.

    Every whole text is read; null and empty texts hold no words and score as such. One row comes back
    for each row, whatever its id; other columns are ignored.
    """
    scored = docs.select(F.col(id_col).alias("doc_id"), grade_chances(model, F.col(text_col)).alias("chances"))
    return scored.select(
        "doc_id", F.aggregate("chances", F.lit(0.0), lambda a, b: a + b).alias("severity"),
        F.size(F.filter("chances", lambda p: p >= 0.5)).alias("grade"), (F.element_at("chances", 1) >= 0.5).alias("toxic"),
    )


def without_toxic(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is more likely clean than toxic, with all their columns."""
    return docs.where(F.element_at(grade_chances(model, docs[text_col]), 1) < 0.5)
