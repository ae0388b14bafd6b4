"""Tracker vitals beside the room conditions measured by the same person's sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.config import materialize
from fleetwatch.functions.readings import METRICS
from fleetwatch.functions.timeparts import MICROS_PER_SECOND, floor_div
from fleetwatch.operators.readings import LOG_POSITION

VITAL_FIELDS = ["device_id", "measured_at", "heart_rate", "systolic", "diastolic", "temperature"]


def vitals_in_context(vitals: DataFrame, clean: DataFrame, registry: DataFrame, max_age_seconds: int = 86_400) -> DataFrame:
    """Each owned tracker's row with its owner's latest room reading, at most ``max_age_seconds`` older.

    Rows without such a reading keep nulls; rows of devices without an owner drop. Readings of one
    instant count once, as that with the smallest log position. A person's rows are split into time
    buckets as long as the greatest age, so the reading sought lies in a row's own bucket or is the last
    of the one before, and no person is sorted in one task.
    """
    age = max_age_seconds * MICROS_PER_SECOND
    bucket = floor_div(F.col("at"), max(age, MICROS_PER_SECOND)).alias("bucket")
    owners = registry.where(F.col("user_id").isNotNull()).select(F.col("device_id").cast("bigint").alias("device_id"), "user_id")
    sensed = clean.withColumn("device_id", F.col("device_id").cast("bigint")).join(owners, "device_id")
    first = F.min(F.struct(*LOG_POSITION, "device_id", "event_time", *METRICS)).alias("room")
    rooms = sensed.groupBy("user_id", F.unix_micros("event_time").alias("at")).agg(first).select("*", bucket)
    rooms = materialize(rooms, "room-readings")
    asked = vitals.join(owners, "device_id").select("user_id", F.unix_micros("measured_at").alias("at"), F.struct(*VITAL_FIELDS).alias("vital"))
    # A reading of the same instant counts as earlier.
    order = Window.partitionBy("user_id", "bucket").orderBy("at", F.col("vital").isNotNull())
    latest = F.last("room", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    met = rooms.unionByName(asked.select("*", bucket), allowMissingColumns=True).withColumn("room", latest).where(F.col("vital").isNotNull())
    ends = rooms.groupBy("user_id", (F.col("bucket") + 1).alias("bucket")).agg(F.max_by("room", "at").alias("earlier"))
    found = met.join(ends, ["user_id", "bucket"], "left").withColumn("room", F.coalesce("room", "earlier"))
    found = found.withColumn("room", F.when(F.col("at") - F.unix_micros("room.event_time") <= age, F.col("room")))
    return found.select(
        "user_id", *[f"vital.{c}" for c in VITAL_FIELDS[:-1]], F.col("vital.temperature").alias("body_temperature"),
        F.col("room.device_id").alias("sensor_id"), F.col("room.event_time").alias("sensed_at"),
        F.col("room.temperature").alias("room_temperature"), "room.humidity", "room.pressure",
    )
