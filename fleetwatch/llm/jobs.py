"""Ready-made jobs: each takes a session and the folder of raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm import (
    alignment,
    best_fit,
    exact_dedup,
    extraction,
    mixing,
    neighbours,
    packing,
    quality,
    repeated_bytes,
    shingle_join,
    toxicity,
    warc,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def exact_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group with equal texts: the one with the largest id."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def warc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, repeated payloads as revisits, and read the archives back."""
    return warc.archive_round_trip(_table(spark, data_dir, "pages"))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix with weights 5, 2, 1 takes, and when in training."""
    return mixing.curriculum(_table(spark, data_dir, "documents"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a fixed quarter of ids is never learnt from, to measure the scores on."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = lambda c: F.crc32(c.cast("string")) % 4 == 2
    model = quality.fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return quality.quality_scores(docs, model).withColumn("held_out", held_out(F.col("doc_id")))


def neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector id."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay all documents into sequences of 4096 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, data_dir, "documents"), path)


def extraction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extraction.extract_main_text(_table(spark, data_dir, "pages"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = _table(spark, data_dir, "documents")
    return toxicity.severity(docs, toxicity.fit_severity(docs, _table(spark, data_dir, "labels")))


def shingle_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 85% of their four-word shingles."""
    return shingle_join.shingle_components(_table(spark, data_dir, "documents"), words=4, percent=85)


def repeated_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove strings of 50 bytes that an earlier document holds too."""
    return repeated_bytes.remove_repeated_bytes(_table(spark, data_dir, "documents")).drop("kept")


def best_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lay all documents, uncut where they fit, into few sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return best_fit.pack_best_fit(_table(spark, data_dir, "documents"), path)


def alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    return alignment.align_tokenizers(_table(spark, data_dir, "documents"), *paths)
