"""Every person's days beside their own normal level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.readings import finite
from fleetwatch.functions.timeparts import local_date

BASELINE_DAYS = 28


def personal_baseline(unified: DataFrame, registry: DataFrame, patients: DataFrame, days: int = BASELINE_DAYS) -> DataFrame:
    """One row per person, metric and calendar day with values, beside the mean of the ``days`` days before it.

    Days are those of the person's time zone, over all of their devices. Values are first added up by day, so
    what is compared is a few numbers a day. Days without values count as calendar days, and every value counts
    the same, however many share its day. Without any value in that time the mean is null.
    """
    owners = registry.select("device_id", "user_id").join(patients.select("user_id", "timezone"), "user_id")
    rows = unified.where(finite(F.col("value"))).join(owners, "device_id").select(
        "user_id", "metric", local_date(F.col("event_time"), F.col("timezone")).alias("day"), "value"
    )
    daily = rows.groupBy("user_id", "metric", "day").agg(
        F.count("*").alias("readings"), F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.sum("value").alias("total")
    )
    before = Window.partitionBy("user_id", "metric").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    return daily.select(
        "user_id", "metric", "day", "readings", "min_value", "max_value", (F.col("total") / F.col("readings")).alias("mean_value"),
        F.coalesce(F.sum("readings").over(before), F.lit(0)).alias("baseline_readings"),
        (F.sum("total").over(before) / F.sum("readings").over(before)).alias("baseline_mean"),
    )


def level_shifts(baseline: DataFrame, catalog: DataFrame, min_days: int = 7) -> DataFrame:
    """The day on which each person's level of a metric moved most, from the daily means of ``personal_baseline``.

    A person's days are cut where the two parts, each of ``min_days`` or more, differ most from one another:
    ``gain`` is the share of the means' variance that lies between them. The earliest day wins if gains are
    equal. Means outside the metric's plausible range are left out, as are people without enough days or
    whose means are all equal. Days without values don't count.
    """
    bounds = F.broadcast(catalog.dropDuplicates(["metric"]).select("metric", "plausible_min", "plausible_max"))
    mean = F.col("mean_value")
    outside = F.coalesce((mean < F.col("plausible_min")) | (mean > F.col("plausible_max")), F.lit(False))
    days = baseline.select("user_id", "metric", "day", F.round("mean_value", 6).alias("mean_value")).join(bounds, "metric").where(~outside)
    own = Window.partitionBy("user_id", "metric")
    days = days.select(
        "user_id", "metric", "day", "mean_value", F.count("*").over(own).alias("n"), F.avg("mean_value").over(own).alias("overall"),
        (F.min("mean_value").over(own) < F.max("mean_value").over(own)).alias("varies"),
    ).where(F.col("varies") & (F.col("n") >= 2 * min_days))
    # Deviations from the overall mean add up to zero, so those of the earlier days alone tell how far the parts differ.
    off, before = F.col("mean_value") - F.col("overall"), own.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "user_id", "metric", "day", "n", "overall", F.count("*").over(before).alias("k"), F.sum(off).over(before).alias("moved"), F.sum(off * off).over(own).alias("spread")
    ).where((F.col("k") >= min_days) & (F.col("n") - F.col("k") >= min_days))
    k, rest, moved = F.col("k"), F.col("n") - F.col("k"), F.col("moved")
    gain = moved * moved * F.col("n") / (k * rest) / F.col("spread")
    split = F.struct(
        F.col("day").alias("change_day"), k.alias("days_before"), rest.alias("days_after"),
        (F.col("overall") + moved / k).alias("mean_before"), (F.col("overall") - moved / rest).alias("mean_after"), gain.alias("gain"),
    )
    best = days.groupBy("user_id", "metric").agg(F.max_by(split, F.struct(F.round(gain, 9), -F.unix_date("day"))).alias("split"))
    return best.select("user_id", "metric", *[f"split.{c}" for c in ("change_day", "days_before", "days_after", "mean_before", "mean_after", "gain")])
