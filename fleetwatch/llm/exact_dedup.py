"""Exact duplicates by a minimal perfect hash over known text digests.

The index maps each distinct digest to a slot without gaps or collisions. A slot holds the full
digest and where its winner is, so a lookup compares all 32 bytes and never takes a stranger for a
member. The index is a table of one row per bucket of digests; each bucket has a bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import materialize
from fleetwatch.llm.text import mix

#: Digests in one bucket of the index, on average, and rows looked up in one task group.
BUCKET_DIGESTS = 20_000
GROUP_ROWS = 100_000
#: Stands for a null id in the index.
NO_ID = -(1 << 63)
INDEX_SCHEMA = "bucket long, levels array<binary>, digests binary, winners binary, sizes binary"


def _words(digests: bytes | np.ndarray) -> np.ndarray:
    """Digests as rows of four 64-bit words."""
    return np.frombuffer(digests, dtype="<u8").reshape(-1, 4)


def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix(words[:, 1] ^ salt) ^ mix(words[:, 2] + salt)) % np.uint64(size)


def build_hash(words: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bit arrays, one per level, and the slot of each of the given distinct digests.

    On each level a digest that is alone at its place sets the bit there; the others go on to the
    next level. The slot is the number of bits set before, over all levels.
    """
    slots = np.zeros(len(words), dtype=np.int64)
    left, levels, base = np.arange(len(words)), [], 0
    while len(left):
        size = max(8, -(-len(left) * 5 // 4 // 8) * 8)
        place = _places(words[left], len(levels), size)
        alone = np.bincount(place.astype(np.int64), minlength=size) == 1
        won = alone[place]
        slots[left[won]] = base + (np.cumsum(alone) - 1)[place[won]]
        levels.append(alone)
        base += int(alone.sum())
        left = left[~won]
    return levels, slots


def look_up(levels: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """The slot of each digest, or -1 where no level has a bit for it; strangers may get a slot too."""
    slots = np.full(len(words), -1, dtype=np.int64)
    left, base = np.arange(len(words)), 0
    for level, bits in enumerate(levels):
        place = _places(words[left], level, len(bits))
        hit = bits[place]
        slots[left[hit]] = base + (np.cumsum(bits) - 1)[place[hit]]
        base += int(bits.sum())
        left = left[~hit]
    return slots


def _build(pdf: pd.DataFrame) -> pd.DataFrame:
    words = _words(b"".join(pdf["digest"]))
    levels, slots = build_hash(words)
    order = np.argsort(slots)
    return pd.DataFrame({
        "bucket": pdf["bucket"].iloc[:1].to_numpy(),
        "levels": [[np.packbits(bits).tobytes() for bits in levels]],
        "digests": [words[order].tobytes()],
        "winners": [pdf["winner"].to_numpy(dtype="<i8")[order].tobytes()],
        "sizes": [pdf["size"].to_numpy(dtype="<i8")[order].tobytes()],
    })


def digest_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest): SHA-256 of each whole text in UTF-8, null being empty. Text doesn't travel further."""
    return docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest"),
    )


def bucket_of(digest, buckets: int):
    return F.pmod(F.xxhash64(digest), F.lit(buckets))


def build_index(rows: DataFrame, buckets: int) -> DataFrame:
    """Index over the distinct digests of ``rows``. The row with the largest id wins; a null id loses to any other."""
    distinct = rows.groupBy("digest").agg(F.coalesce(F.max("id"), F.lit(NO_ID)).alias("winner"), F.count("*").alias("size"))
    return distinct.withColumn("bucket", bucket_of("digest", buckets)).groupBy("bucket").applyInPandas(_build, INDEX_SCHEMA)


def match(rows: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """(id, digest, winner, size) for every row; winner and size are null where the index lacks the digest.

    A bucket with many rows, such as that of a text copied millions of times, is dealt to several
    groups, each of which gets the bucket's slots.
    """
    rows = rows.withColumn("bucket", bucket_of("digest", buckets))
    parts = rows.groupBy("bucket").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("long").alias("parts"))
    dealt = rows.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    slots = parts.join(index, "bucket", "left").select(
        F.col("bucket").alias("slot_bucket"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("slot_part"),
        "levels", "digests", "winners", "sizes",
    )

    def check(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = left[["id", "digest"]].copy()
        out["winner"], out["size"] = None, None
        if not len(left) or not len(right) or right["digests"].iloc[0] is None:
            return out
        slot_row = right.iloc[0]
        levels = [np.unpackbits(np.frombuffer(b, dtype=np.uint8)).astype(bool) for b in slot_row["levels"]]
        words, known = _words(b"".join(left["digest"])), _words(slot_row["digests"])
        slot = look_up(levels, words)
        same = (slot >= 0) & (known[slot] == words).all(axis=1)
        for name, values in (("winner", slot_row["winners"]), ("size", slot_row["sizes"])):
            out[name] = pd.array(np.frombuffer(values, dtype="<i8")[slot], dtype="Int64")
            out.loc[~same, name] = pd.NA
        return out

    return dealt.select("bucket", "part", "id", "digest").groupBy("bucket", "part").cogroup(
        slots.groupBy("slot_bucket", "slot_part")
    ).applyInPandas(check, "id long, digest binary, winner long, size long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", history: DataFrame | None = None) -> DataFrame:
    """For every row of ``docs``, which row of its equal texts stays.

    Returns ``doc_id``, ``keep_id`` (largest id among equal texts), ``group_size``, ``kept`` and
    ``text_sha256``. ``history`` holds earlier documents with the same columns: texts known there are
    repeats whatever their id, and keep_id is the earlier winner; group_size then counts the earlier rows.
    Without it, the half of ``docs`` with the larger ids is the history of the other half: a text found
    there has its winner there. Texts that the history lacks are grouped among themselves.

    Null and empty texts are equal. A null id loses to any other and, if it alone holds a text, stays
    with a null keep_id. Rows repeated with their id are all marked kept when that id wins. An empty
    table gives an empty result; other columns are ignored.
    """
    rows = materialize(digest_rows(docs, id_col, text_col), "digests")
    if history is None:
        middle = rows.agg(F.percentile_approx("id", 0.5)).first()[0]
        known_row = F.coalesce(F.col("id") >= F.lit(middle).cast("long"), F.lit(False))
        known = rows.where(known_row)
    else:
        known_row, known = F.lit(False), materialize(digest_rows(history, id_col, text_col), "digests")
    buckets = max(1, -(-known.count() // BUCKET_DIGESTS))
    found = materialize(match(rows, build_index(known, buckets), buckets), "matches")
    member = F.col("winner").isNotNull()
    # Members from outside the history add to its group sizes; the others form groups of their own.
    asking = found.where(~known_row) if history is None else found.where(~member)
    groups = asking.groupBy("digest").agg(F.max("id").alias("newest"), F.count("*").alias("n"))
    repeat = member if history is not None else F.lit(False)
    keep_id = F.when(member, F.when(F.col("winner") != NO_ID, F.col("winner"))).otherwise(F.col("newest"))
    return found.join(groups, "digest", "left").select(
        F.col("id").alias("doc_id"), keep_id.alias("keep_id"), (F.coalesce("size", F.lit(0)) + F.coalesce("n", F.lit(0))).alias("group_size"),
        (~repeat & F.col("id").eqNullSafe(keep_id)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one for each distinct text.

    Of rows that also share their id, any one stays.
    """
    stays = exact_duplicates(docs, id_col, text_col).where("kept").groupBy("doc_id", "text_sha256").agg(F.count("*").alias("n"))
    stays = materialize(stays, "stays")
    own = docs[id_col].cast("long").eqNullSafe(stays["doc_id"]) & (F.sha2(F.coalesce(docs[text_col], F.lit("")), 256) == stays["text_sha256"])
    repeated = docs.join(stays.where("n > 1"), own, "left_semi")
    return docs.join(stays.where("n = 1"), own, "left_semi").union(repeated.dropDuplicates([id_col, text_col]))
