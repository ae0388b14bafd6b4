"""A stored history of alerts by person, showing how unusual each metric was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwatch.config import materialize
from fleetwatch.operators.readings import LOG_POSITION

#: Values are first counted in steps of a sixteenth, so a device's values are never sorted in one task.
STEPS_PER_UNIT = 16


def metric_values(labelled: DataFrame, metrics: tuple[str, ...], keep: list[str]) -> DataFrame:
    """One row per labelled row and metric: the columns to ``keep``, ``metric`` and ``value``."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return labelled.select(*keep, F.explode(pairs).alias("pair")).select(*keep, "pair.*")


def rows_below(counts: DataFrame, own: list[str]) -> DataFrame:
    """Counts of equal values (columns ``own``, ``value``, ``n``) with ``lower``, the rows of ``own`` with a smaller value, and ``total``.

    The counts of all lower steps and of the lower values within the step add up to the rows below.
    """
    counts = counts.withColumn("step", F.rint(F.col("value") * STEPS_PER_UNIT))
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    steps = counts.groupBy(*own, "step").agg(F.sum("n").alias("n"))
    steps = steps.select(
        *own, "step", before(Window.partitionBy(*own).orderBy("step")).alias("lower_steps"), F.sum("n").over(Window.partitionBy(*own)).alias("total")
    )
    ranked = counts.withColumn("within", before(Window.partitionBy(*own, "step").orderBy("value")))
    return ranked.join(steps, [*own, "step"]).withColumn("lower", F.col("lower_steps") + F.col("within")).drop("step", "lower_steps", "within")


def value_shares(labelled: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    """(device_id, metric, value, below, above) for each flagged value.

    ``below`` and ``above`` are the exact shares of the device's rows, flagged or not, with a smaller and
    with a greater value. Equal values are counted before the shuffle.
    """
    own = ["device_id", "metric"]
    values = metric_values(labelled, metrics, ["device_id", "is_anomaly"])
    counts = materialize(values.groupBy(*own, "value").agg(F.count("*").alias("n"), F.max("is_anomaly").alias("flagged")), "values")
    lower, total = F.col("lower"), F.col("total")
    return rows_below(counts, own).where("flagged").select(
        *own, "value", (lower / total).alias("below"), ((total - lower - F.col("n")) / total).alias("above")
    )


def alerts_by_metric(labelled: DataFrame, feed: str, time_col: str, metrics: tuple[str, ...], registry: DataFrame) -> DataFrame:
    """Each flagged row of a feed under its device's owner, one row per metric. Devices without an owner are left out."""
    positions = [F.col(c) if c in labelled.columns else F.lit(None).cast(t).alias(c) for c, t in zip(LOG_POSITION, ("string", "int", "bigint"))]
    flagged = labelled.where("is_anomaly").select("device_id", F.col(time_col).alias("event_time"), *positions, *metrics)
    owners = registry.where("user_id is not null").select("device_id", "user_id")
    rows = metric_values(flagged, metrics, ["device_id", "event_time", *LOG_POSITION])
    return rows.join(value_shares(labelled, metrics), ["device_id", "metric", "value"]).join(owners, "device_id").select(
        "user_id", F.lit(feed).alias("feed"), F.col("device_id").cast("bigint").alias("device_id"), "event_time", *LOG_POSITION,
        "metric", "value", "below", "above",
    )


def store_alerts(alerts: DataFrame, path: str) -> None:
    """Write the alerts in the order of their persons, so that a lookup skips the files of others."""
    alerts.repartitionByRange("user_id", "event_time").sortWithinPartitions("user_id", "event_time").write.mode("errorifexists").parquet(path)


def alerts_of(spark: SparkSession, path: str, users: list[int] | None = None) -> DataFrame:
    """The stored alerts of ``users`` (default: everyone). Unknown ids give none; an id listed twice counts once."""
    stored = spark.read.parquet(path)
    return stored if users is None else stored.where(F.col("user_id").isin([int(u) for u in set(users)]))
