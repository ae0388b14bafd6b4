"""One record per person for a personal page or assistant: latest metrics, usual range and recent alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import materialize
from fleetwatch.functions.readings import finite
from fleetwatch.functions.vitals import strip_blanks
from fleetwatch.operators.alerts import rows_below


def metric_summaries(rows: DataFrame) -> DataFrame:
    """Per person and metric of ``rows``: the number of values, the latest one, and those a twentieth from either end.

    Equal values are counted before they are ranked, so no person's values are sorted in one task.
    """
    own = ["user_id", "metric"]
    counts = materialize(rows.groupBy(*own, "value").agg(F.count("*").alias("n"), F.max("event_time").alias("latest_at"), F.min("unit").alias("unit")), "values")
    # Whole numbers keep the ranks exact.
    at_rank = lambda rank: F.min(F.when(F.col("lower") + F.col("n") >= rank, F.col("value")))
    last = F.max(F.struct("latest_at", "value"))
    return rows_below(counts, own).groupBy(*own).agg(
        F.min("unit").alias("unit"), F.sum("n").alias("readings"), last["value"].alias("latest"), last["latest_at"].alias("latest_at"),
        at_rank(F.expr("(total + 19) div 20")).alias("low"), at_rank(F.expr("(19 * total + 19) div 20")).alias("high"),
    )


def chat_profiles(unified: DataFrame, labelled: DataFrame, registry: DataFrame, patients: DataFrame, as_of: str, days: int = 90) -> DataFrame:
    """One row per person of ``patients`` over the ``days`` before ``as_of`` (UTC, ISO 8601).

    ``metrics`` holds an entry for each metric measured by the person's devices, in the order of their names;
    without any it is empty. ``alerts`` counts the flagged ones of ``labelled`` (device_id, event_time, is_anomaly).
    """
    end = F.lit(as_of).cast("timestamp")
    start = F.timestamp_seconds(F.unix_seconds(end) - days * 86_400)
    recent = (F.col("event_time") >= start) & (F.col("event_time") < end)
    owners = registry.where("user_id is not null").select("device_id", "user_id")
    entry = F.struct("metric", "unit", "readings", "latest", "latest_at", "low", "high")
    metrics = metric_summaries(unified.where(recent & finite(F.col("value"))).join(owners, "device_id")).groupBy("user_id").agg(F.array_sort(F.collect_list(entry)).alias("metrics"))
    flagged = labelled.where(recent & F.col("is_anomaly")).groupBy("device_id").agg(F.count("*").alias("n"))
    alerts = flagged.join(owners, "device_id").groupBy("user_id").agg(F.sum("n").alias("alerts"))
    name = F.regexp_replace(strip_blanks(F.col("display_name")), r"\s+", " ")
    return patients.select("user_id", F.when(name != "", name).alias("name")).join(metrics, "user_id", "left").join(alerts, "user_id", "left").select(
        "user_id", "name", F.coalesce("metrics", F.array().cast(metrics.schema["metrics"].dataType)).alias("metrics"), F.coalesce("alerts", F.lit(0)).alias("alerts")
    )


def store_profiles(profiles: DataFrame, path: str) -> DataFrame:
    """Write the profiles in the order of their persons, so that looking up one ``user_id`` skips the files of others."""
    profiles.repartitionByRange("user_id").sortWithinPartitions("user_id").write.mode("errorifexists").parquet(path)
    return profiles.sparkSession.read.parquet(path)
