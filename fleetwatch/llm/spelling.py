"""Group the spelling variants of a corpus' words, by positional chunks.

Two words are near if one edit turns one into the other. The shorter of them contributes two disjoint
chunks, its halves; the longer one contributes grams at the places where such a chunk can stand, which an
edit shifts by one at most. One edit spares one of the chunks, so near words meet there. Since half a word
is common to many words, the half that holds the edit is cut in two once more and the chunk that is spared
in it belongs to the key too: few words meet that aren't near. Those that meet are verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import materialize

#: Latin letters, with and without marks.
WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A word is taken for a variant of one that is at least so many times as frequent.
RATIO = 10


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the words that are long and frequent enough; only A to Z are lower-cased."""
    words = F.regexp_extract_all(F.translate(text_col, UPPER, LOWER), F.lit(WORD), F.lit(0))
    words = docs.select(F.explode(words).alias("word")).where(F.length("word") >= least_letters)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def chunk_keys(word: Column, longer: int) -> Column:
    """Keys under which ``word`` meets words that are ``longer`` letters shorter and differ by one edit.

    The shorter word is cut into halves, and these again; each key leaves out one of the four parts, in
    which the edit may lie, and keeps the place of the cut. What follows the edit stands ``longer`` letters
    further on in the longer word.
    """
    length = F.length(word) - longer
    half = F.floor(length / 2).cast("int")
    cuts = [F.lit(0), F.floor(half / 2).cast("int"), half, (half + F.floor((length - half) / 2)).cast("int"), length]
    return F.array(*[
        F.struct(
            length.alias("length"), F.lit(part).alias("part"),
            F.concat(F.substring(word, F.lit(1), start), F.substring(word, end + longer + 1, length)).alias("kept"),
        ) for part, (start, end) in enumerate(zip(cuts, cuts[1:]))
    ])


def near_words(words: DataFrame) -> DataFrame:
    """(a, n_a, b, n_b): each pair of ``words`` that one inserted, deleted or replaced letter tells apart, once."""
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(chunk_keys(F.col("word"), 0)).alias("key"))
    same = chunks.select(F.col("a").alias("b"), F.col("n_a").alias("n_b"), "key")
    grams = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.explode(chunk_keys(F.col("word"), 1)).alias("key"))
    met = chunks.join(same.union(grams), "key").where((F.length("a") < F.length("b")) | (F.col("a") < F.col("b")))
    near = met.where(F.levenshtein("a", "b", 1) == 1)
    # Words that differ in one of several equal letters meet under more than one key.
    return near.groupBy("a", "b").agg(F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of ``forms`` (word, form): the last word on the way from form to form.

    Each round doubles the steps taken. A form is several times as frequent as its word, so ways are short.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """The likely standard form of each word of a corpus.

    Words are runs of Latin letters in lower case, of at least ``least_letters`` letters and ``least_count``
    occurrences. A word's ``form`` is the most frequent word near it, of equals the first in code-point
    order, if that is at least ``ratio`` times as frequent; else null. Following forms leads to its
    ``root``, or the word itself. Returns also its occurrences ``n``, the number ``n_near`` of near words
    and its form's occurrences ``form_n``.

    Null and empty texts have no words, and repeated rows count each. An empty table gives an empty result.
    """
    if least_letters < 4:
        raise ValueError("words of fewer than 4 letters can't be cut into four parts")
    words = materialize(word_counts(docs, text_col, least_letters, least_count), "words")
    near = near_words(words)
    # One pass over the pairs for both directions.
    sides = near.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("word")).alias("near")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("n_a")).alias("n"), F.col("a").alias("word")).alias("near")),
    )).alias("side")).select("side.*")
    best = sides.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    frequent = -F.col("near.n") >= ratio * F.col("n")
    found = materialize(words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("near.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("near.n")).alias("form_n"),
    ), "forms")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
