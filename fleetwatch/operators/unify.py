"""One long metrics format for all feeds, driven by the metric catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNIFIED_COLUMNS = ["feed", "device_id", "event_time", "metric", "value", "unit"]

# Source fields of the tracker feed that are not plain columns: blood
# pressure yields two metrics, in catalog order.
_TRACKER_FIELDS = {"heart_rate": ["heart_rate"], "blood_pressure": ["systolic", "diastolic"], "temperature": ["temperature"]}


def _catalog_slots(catalog: DataFrame) -> DataFrame:
    """Catalog rows numbered within (feed, source_field) in catalog order."""
    positioned = catalog.withColumn("_pos", F.monotonically_increasing_id())
    first = positioned.groupBy("metric").agg(
        F.min(F.struct("_pos", "feed", "source_field", "unit")).alias("_r")
    )
    rows = first.select("metric", "_r.*")
    w = Window.partitionBy("feed", "source_field").orderBy("_pos")
    return rows.withColumn("_slot", F.row_number().over(w) - 1).drop("_pos")


def _long(rows: DataFrame, feed: str, time_col: str, columns: dict[str, list[str]]) -> DataFrame:
    """Stack (source_field, slot, value) rows from the wide rows of one feed."""
    entries = []
    for field, cols in columns.items():
        for slot, c in enumerate(cols):
            entries.append(
                F.struct(
                    F.lit(field).alias("source_field"),
                    F.lit(slot).alias("_slot"),
                    F.col(c).cast("double").alias("value"),
                )
            )
    stacked = rows.select(
        F.lit(feed).alias("feed"),
        F.col("device_id").cast("bigint").alias("device_id"),
        F.col(time_col).alias("event_time"),
        F.explode(F.array(*entries)).alias("_e"),
    )
    return stacked.select("feed", "device_id", "event_time", "_e.*").where(
        F.col("value").isNotNull() & ~F.isnan("value")
    )


def unify_metrics(clean: DataFrame, vitals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sensor readings and tracker vitals as (feed, device, time, metric, value, unit) rows.

    The catalog (a handful of rows) is broadcast; each wide row becomes up to
    three (sensor) or four (tracker) long rows without a shuffle.
    """
    sensor = _long(
        clean, "sensor", "event_time", {m: [m] for m in ("temperature", "humidity", "pressure")}
    )
    tracker = _long(vitals, "tracker", "measured_at", _TRACKER_FIELDS)
    slots = F.broadcast(_catalog_slots(catalog).select("feed", "source_field", "_slot", "metric", "unit"))
    return (
        sensor.unionByName(tracker)
        .join(slots, ["feed", "source_field", "_slot"])
        .select(*UNIFIED_COLUMNS)
    )


def plausibility_check(unified: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unified rows outside their metric's plausible range (bounds inclusive; infinities fail)."""
    bounds = F.broadcast(catalog.dropDuplicates(["metric"]).select("metric", "plausible_min", "plausible_max"))
    v = F.col("value")
    outside = (v < F.col("plausible_min")) | (v > F.col("plausible_max"))
    return unified.join(bounds, "metric").where(outside).select(
        *UNIFIED_COLUMNS, "plausible_min", "plausible_max"
    )
