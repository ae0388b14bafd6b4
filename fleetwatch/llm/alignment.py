"""Align the tokens of two tokenizers over a corpus.

Copies are common, so texts are first brought together by their full text and each distinct one is
tokenised once. Where a token of either tokenizer ends at the same byte, the two are linked; how often an
id pair is linked in the whole corpus says which ids stand for each other.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.config import materialize
from fleetwatch.llm.parts import Parts, Ragged, part_spans
from fleetwatch.llm.text import text_slices

#: Links of distinct parts that a Python worker remembers before it starts afresh, about 100 bytes each.
CACHED_LINKS = 2_000_000
SLICE_BYTES = 1 << 20
#: Both tokenizers start a new token at a blank behind other characters.
OPENS = np.arange(256) == 0x20
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = pa.schema([("text_id", pa.string()), ("copies", pa.int64()), *[(c, pa.int64()) for c in MEASURES],
                     ("groups_sha256", pa.string()), ("links", pa.list_(pa.int64()))])


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones themselves, others from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Aligner:
    """Aligned parts of texts. A link is held as one number: the first tokenizer's id times 2^32, plus the second's."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.bytewise, self.pieces = Tokenizer.from_file(byte_path), SentencePieceProcessor(model_file=piece_path)
        self.bytewise.encode_special_tokens = True
        alphabet = byte_alphabet()
        self.a_bytes = {i: bytes(alphabet[c] for c in entry) if set(entry) <= alphabet.keys() else entry.encode()
                        for entry, i in self.bytewise.get_vocab().items()}
        self.blank = self.pieces.piece_to_id("▁")
        piece = self.pieces.id_to_piece
        self.b_bytes = [bytes([int(piece(i)[3:-1], 16)]) if self.pieces.is_byte(i) else piece(i).replace("▁", " ").encode()
                        for i in range(self.pieces.vocab_size())]
        self.forget()

    def forget(self) -> None:
        self.parts, self.links = Parts(), Ragged(np.int64)
        self.counts, self.groups = np.empty((0, 4), dtype=np.int64), []

    def align(self, text: str, a: list[int], b: list[int]) -> tuple[tuple[int, int, int, int], list[int], bytes]:
        """(tokens of either, groups, whether the bytes differ), links and the groups written out, of one part."""
        a_bytes, b_bytes = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == text.encode():
            return (0, 0, 0, 1), [], b""
        links, groups, j, b_end, a_end, first_a, first_b = [], [], 0, 0, 0, 0, 0
        for i, token in enumerate(a):
            a_end += len(a_bytes[i])
            while b_end < a_end:
                b_end += len(b_bytes[j])
                j += 1
            if a_end == b_end:
                links.append(token << 32 | b[j - 1])
                groups.append(f"{','.join(map(str, a[first_a : i + 1]))}|{','.join(map(str, b[first_b:j]))}")
                first_a, first_b = i + 1, j
        return (len(a), len(b), len(groups), 0), links, ";".join(groups).encode()

    def slices(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, list[str], np.ndarray, np.ndarray]]:
        """Runs of texts: the first one's row, n_a, n_b and n_groups of each, the digests of their groups, all
        links, and where those of each text start (and the end). Texts whose tokens lose bytes have none."""
        blank = pa.scalar(" ", pa.large_string())
        column = pa.compute.binary_join_element_wise(blank, column.cast(pa.large_string()), pa.scalar("", pa.large_string()))
        for row, data, offsets in text_slices(column, SLICE_BYTES):
            if len(self.links.values) > CACHED_LINKS:
                self.forget()
            starts, ends, first = part_spans(data, offsets, OPENS)
            places, new = self.parts.places(data, starts, ends)
            encoded = self.bytewise.encode_batch(new, add_special_tokens=False)
            # The second tokenizer puts a blank in front by itself, but not of nothing; every part starts with one.
            pieces = self.pieces.encode([part[1:] for part in new], num_threads=1)
            learnt = [self.align(part, a.ids, b or [self.blank]) for part, a, b in zip(new, encoded, pieces)]
            if learnt:
                counts, links, groups = zip(*learnt)
                self.counts = np.concatenate([self.counts, np.array(counts, dtype=np.int64)])
                self.links.extend(links)
                self.groups += groups
            sums = np.add.reduceat(self.counts[places], first[:-1])
            whole = sums[:, 3] == 0
            written = [self.groups[place] for place in places.tolist()]
            digests = [hashlib.sha256(b";".join(written[a:b])).hexdigest() if ok else "" for ok, a, b in zip(whole, first[:-1], first[1:])]
            links, total = self.links.take(places[np.repeat(whole, np.diff(first))])
            sizes = np.where(whole, sums[:, 2], 0)
            yield row, sums[:, :3] * whole[:, None], digests, links, np.concatenate([[0], np.cumsum(sizes)])


@functools.lru_cache(maxsize=1)
def worker_aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner for all tasks of a Python worker, so that each learns from those before it."""
    return Aligner(byte_path, piece_path)


def aligned_texts(texts: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Tokens and links of each distinct text (columns text_id, copies, text)."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(byte_path, piece_path)
        for batch in batches:
            for row, counts, digests, links, starts in aligner.slices(batch.column("text")):
                own = batch.slice(row, len(counts))
                yield pa.RecordBatch.from_arrays(
                    [own.column("text_id").cast(pa.string()), own.column("copies"), *map(pa.array, counts[:, [0, 1, 2, 2]].T), pa.array(digests),
                     pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(links))], schema=ALIGNED)

    return texts.select("text_id", "copies", "text").mapInArrow(
        align, f"text_id string, copies long, {', '.join(f'{c} long' for c in MEASURES)}, groups_sha256 string, links array<long>"
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(link, count, best): how often each id pair is linked in the corpus, copies included, and whether none of its second id is linked more."""
    counts = aligned.select("copies", F.explode("links").alias("link")).groupBy("link").agg(F.sum("copies").alias("count"))
    own = Window.partitionBy(F.col("link").bitwiseAND((1 << 32) - 1))
    return counts.withColumn("best", (F.col("count") == F.max("count").over(own)).cast("int"))


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level (A) and a piece tokenizer (B) line up in each document.

    Texts are read behind a blank. Returns one row per document: its numbers of tokens ``n_a`` and ``n_b``;
    ``n_groups``, the stretches between bytes at which tokens of both end; ``n_links``, the pairs of an A and
    a B token that end together; ``n_best``, links whose id pair is the most frequent one of its B id in the
    corpus, ties included; ``count_sum``, the corpus-wide counts of its links added up; and ``groups_sha256``
    of the groups' ids, written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that either tokenizer doesn't give back byte by byte, have zeros and an
    empty digest. Rows with equal or null ids are returned each. An empty table gives an empty result.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    text_id = F.sha2("text", 256).alias("text_id")
    distinct = rows.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = materialize(aligned_texts(distinct.select(text_id, "copies", "text"), byte_path, piece_path), "aligned")
    # Of two tokens that end together, one holds the end of the other. So there are no more pairs than ends
    # of entries in both vocabularies, however large the corpus: a few hundred thousand.
    counts = F.broadcast(materialize(pair_counts(aligned), "pairs"))
    linked = aligned.select("text_id", F.explode("links").alias("link")).join(counts, "link").groupBy("text_id").agg(
        F.sum("best").alias("n_best"), F.sum("count").alias("count_sum")
    )
    measured = aligned.drop("links", "copies").join(linked, "text_id", "left")
    numbers = [*MEASURES, "n_best", "count_sum"]
    return rows.select("doc_id", text_id).join(measured, "text_id", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")
    )
