"""Tracker vitals: typed rows, one current row per device and measurement time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.vitals import parse_blood_pressure, parse_device_id, parse_measured_at

VITAL_COLUMNS = [
    "device_id",
    "measured_at",
    "heart_rate",
    "systolic",
    "diastolic",
    "temperature",
    "source_app",
    "fetched_at",
]
VITAL_KEY = ["device_id", "measured_at"]
# Among rows of one key: latest pull first, then the largest values (Spark
# orders null lowest and NaN highest), then the app name for a total order.
PREFERENCE = ["fetched_at", "heart_rate", "systolic", "diastolic", "temperature", "source_app"]


def vitals_normalize(feed: DataFrame) -> DataFrame:
    """One typed row per vendor row: bigint device id, measurement instant, split pressure."""
    systolic, diastolic = parse_blood_pressure(F.col("blood_pressure"))
    return feed.select(
        parse_device_id(F.col("device_id")).alias("device_id"),
        parse_measured_at(F.col("timestamp")).alias("measured_at"),
        F.col("heart_rate").cast("double").alias("heart_rate"),
        systolic.alias("systolic"),
        diastolic.alias("diastolic"),
        F.col("temperature").cast("double").alias("temperature"),
        F.col("source_app"),
        F.col("fetched_at").cast("timestamp").alias("fetched_at"),
    )


def keyed(normalized: DataFrame) -> DataFrame:
    """Rows that have both a device and a measurement time."""
    return normalized.where(F.col("device_id").isNotNull() & F.col("measured_at").isNotNull())


def unkeyed(normalized: DataFrame) -> DataFrame:
    """Rows without a device or a time: they cannot be stored and go to quarantine."""
    return normalized.where(F.col("device_id").isNull() | F.col("measured_at").isNull())


def latest_per_key(rows: DataFrame) -> DataFrame:
    """One row per (device_id, measured_at): the preferred one, by a max over a struct.

    A max aggregate combines partially on each task before the shuffle, so
    repeated pulls of a busy device collapse early and no key is sorted whole.
    """
    best = F.max(F.struct(*PREFERENCE)).alias("_best")
    picked = rows.groupBy(*VITAL_KEY).agg(best)
    return picked.select(*VITAL_KEY, *[F.col(f"_best.{c}").alias(c) for c in PREFERENCE]).select(
        *VITAL_COLUMNS
    )


def vitals_dedupe(feed: DataFrame) -> DataFrame:
    """Current tracker readings: normalized, keyed, latest pull per device and time."""
    return latest_per_key(keyed(vitals_normalize(feed)))


def merge_upsert(history: DataFrame, batch: DataFrame) -> DataFrame:
    """History merged with a batch of normalized rows: the preferred row per key wins.

    Applying the same rule to history plus batch makes the merge idempotent
    and equal to deduplicating all rows at once.
    """
    return latest_per_key(history.select(*VITAL_COLUMNS).unionByName(keyed(batch).select(*VITAL_COLUMNS)))
