"""Reports over readings, vitals, the device registry and the message log.

Each report aggregates the large tables first (partial aggregation before
every shuffle) and joins the small dimension tables (registry, patients)
afterwards, so the big side is never shuffled by a skewed device key just to
pick up a dimension column.  Ordered comparisons within a device or a log
partition ("consecutive" values) are split by a coarse bucket of the
ordering value, so no single device or partition is sorted in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.config import materialize
from fleetwatch.functions.readings import METRICS
from fleetwatch.functions.timeparts import (
    local_date,
    utc_date,
    utc_monday,
    whole_seconds_between,
)
from fleetwatch.functions.vitals import normalize_firmware
from fleetwatch.operators.forest import BROADCAST_MAX_KEYS
from fleetwatch.operators.readings import (
    LOG_POSITION,
    distinct_positions,
    quarantine_bad_messages,
    usable_readings,
)


def _small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Broadcast hint for a dimension table whose row count is known and bounded.

    Without a known count no hint is given: Spark then broadcasts the table
    only if its measured size is under ``spark.sql.autoBroadcastJoinThreshold``
    (at planning time, or at run time with adaptive execution).
    """
    if rows is not None and rows <= BROADCAST_MAX_KEYS:
        return F.broadcast(df)
    return df


def consecutive_pairs(
    df: DataFrame, keys: list[str], order: str, bucket: Column, prev: str, cur: str
) -> DataFrame:
    """Pairs of consecutive distinct ``order`` values within each key.

    The values are split by ``bucket`` (monotone in ``order``): pairs inside a
    bucket come from a window over (keys, bucket); pairs across buckets join
    the last value of one non-empty bucket to the first of the next, using a
    per-bucket summary that is tiny compared with the rows.
    """
    values = df.select(*keys, order).where(F.col(order).isNotNull()).distinct()
    values = values.withColumn("_b", bucket)
    w_in = Window.partitionBy(*keys, "_b").orderBy(order)
    inside = values.select(
        *keys, F.lag(order).over(w_in).alias(prev), F.col(order).alias(cur)
    ).where(F.col(prev).isNotNull())
    ends = values.groupBy(*keys, "_b").agg(F.min(order).alias("_first"), F.max(order).alias("_last"))
    w_across = Window.partitionBy(*keys).orderBy("_b")
    across = ends.select(
        *keys, F.lag("_last").over(w_across).alias(prev), F.col("_first").alias(cur)
    ).where(F.col(prev).isNotNull())
    return inside.unionByName(across)


# ---------------------------------------------------------------- message log


def quarantine_summary(messages: DataFrame) -> DataFrame:
    """Quarantined messages per UTC day of arrival and reason, with their share of the day."""
    q = quarantine_bad_messages(messages).groupBy(
        utc_date(F.col("broker_time")).alias("day"), "reason"
    ).agg(F.count(F.lit(1)).alias("messages"))
    per_day = distinct_positions(messages.select(*LOG_POSITION, "broker_time")).groupBy(
        utc_date(F.col("broker_time")).alias("day")
    ).agg(F.count(F.lit(1)).alias("_all"))
    return q.join(per_day, "day").select(
        "day", "reason", "messages", (F.col("messages") / F.col("_all")).alias("share")
    )


def duplicate_report(messages: DataFrame, clean: DataFrame) -> DataFrame:
    """Per UTC day of arrival: rows, landing replays and producer retries removed."""
    day = utc_date(F.col("broker_time")).alias("day")
    rows = messages.groupBy(day).agg(F.count(F.lit(1)).alias("rows"))
    positions = distinct_positions(messages).groupBy(day).agg(F.count(F.lit(1)).alias("_positions"))
    usable = usable_readings(distinct_positions(messages)).groupBy(day).agg(
        F.count(F.lit(1)).alias("_usable")
    )
    kept = clean.groupBy(day).agg(F.count(F.lit(1)).alias("_clean"))
    out = rows.join(positions, "day", "left").join(usable, "day", "left").join(kept, "day", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "day",
        "rows",
        (F.col("rows") - F.coalesce("_positions", zero)).alias("replays"),
        (F.coalesce("_usable", zero) - F.coalesce("_clean", zero)).alias("retries"),
    )


def late_arrival_report(clean: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of measurement: readings, late ones, clock-ahead ones and the largest lag."""
    lag = whole_seconds_between(F.col("broker_time"), F.col("event_time"))
    return (
        clean.select(utc_date(F.col("event_time")).alias("day"), lag.alias("_lag"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count_if(F.col("_lag") > late_after_seconds).alias("late"),
            F.count_if(F.col("_lag") < 0).alias("ahead"),
            F.max("_lag").alias("max_lag_seconds"),
        )
    )


def misrouted_messages(clean: DataFrame, main_topic: str = "iot-data") -> DataFrame:
    """Clean readings on topics other than the main one, per topic and device."""
    return (
        clean.where(F.col("topic") != F.lit(main_topic))
        .groupBy("topic", "device_id")
        .agg(F.count(F.lit(1)).alias("readings"), F.max("broker_time").alias("last_seen"))
    )


def offset_gaps(messages: DataFrame, bucket_bits: int = 20) -> DataFrame:
    """Holes in each topic partition's retained offsets."""
    pairs = consecutive_pairs(
        messages,
        ["topic", "kafka_partition"],
        "log_offset",
        F.shiftright(F.col("log_offset"), bucket_bits),
        "after_offset",
        "before_offset",
    )
    return pairs.where(F.col("before_offset") - F.col("after_offset") > 1).select(
        "topic",
        "kafka_partition",
        "after_offset",
        "before_offset",
        (F.col("before_offset") - F.col("after_offset") - 1).alias("missing"),
    )


# ---------------------------------------------------------------- readings


def distinct_devices(clean: DataFrame) -> DataFrame:
    """Devices present in the readings with counts and first and last reading times."""
    return clean.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def device_daily_stats(clean: DataFrame) -> DataFrame:
    """Per device and UTC day: readings and min, max and mean of each metric."""
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in METRICS:
        aggs += [F.min(m).alias(f"min_{m}"), F.max(m).alias(f"max_{m}"), F.avg(m).alias(f"mean_{m}")]
    return clean.groupBy("device_id", utc_date(F.col("event_time")).alias("day")).agg(*aggs)


def device_normal_range(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per device: readings and approximate 5th and 95th percentiles of each metric.

    ``percentile_approx`` keeps a bounded quantile sketch per device, merged
    across tasks, with rank error at most n / accuracy.
    """
    aggs = [F.count(F.lit(1)).alias("readings")]
    for m in METRICS:
        qs = F.percentile_approx(m, [0.05, 0.95], accuracy)
        aggs.append(qs.alias(f"_q_{m}"))
    out = clean.groupBy("device_id").agg(*aggs)
    cols = ["device_id", "readings"]
    for m in METRICS:
        cols += [F.col(f"_q_{m}")[0].alias(f"p05_{m}"), F.col(f"_q_{m}")[1].alias(f"p95_{m}")]
    return out.select(*cols)


def device_outages(clean: DataFrame, gap_seconds: int = 6 * 3600) -> DataFrame:
    """Gaps longer than ``gap_seconds`` between consecutive distinct reading times of a device."""
    pairs = consecutive_pairs(
        clean, ["device_id"], "event_time", utc_date(F.col("event_time")), "gap_start", "gap_end"
    )
    seconds = whole_seconds_between(F.col("gap_end"), F.col("gap_start"))
    longer = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) > F.lit(gap_seconds * 1_000_000)
    return pairs.where(longer).select("device_id", "gap_start", "gap_end", seconds.alias("gap_seconds"))


def registry_check(clean: DataFrame, registry: DataFrame) -> DataFrame:
    """Clean readings from unknown devices or outside the device's service period."""
    reg = _small(registry.select("device_id", "registered_at", "retired_at").withColumnRenamed("device_id", "_rid"))
    joined = clean.join(reg, F.col("device_id").cast("bigint") == F.col("_rid"), "left")
    reason = (
        F.when(F.col("_rid").isNull(), "unknown_device")
        .when(F.col("event_time") < F.col("registered_at"), "before_registration")
        .when(F.col("retired_at").isNotNull() & (F.col("event_time") >= F.col("retired_at")), "after_retirement")
    )
    return joined.select(*LOG_POSITION, "device_id", "event_time", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def fleet_inventory(registry: DataFrame, clean: DataFrame, vitals: DataFrame) -> DataFrame:
    """Devices, devices in service and their readings per kind, model and firmware."""
    per_device = (
        clean.select(F.col("device_id").cast("bigint").alias("device_id"))
        .unionByName(vitals.select("device_id"))
        .groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("_readings"))
    )
    devices = registry.select(
        "device_id",
        "device_kind",
        "hw_model",
        normalize_firmware(F.col("firmware")).alias("firmware"),
        "retired_at",
    )
    return (
        devices.join(per_device, "device_id", "left")
        .groupBy("device_kind", "hw_model", "firmware")
        .agg(
            F.count(F.lit(1)).alias("devices"),
            F.count_if(F.col("retired_at").isNull()).alias("in_service"),
            F.coalesce(F.sum("_readings"), F.lit(0)).cast("bigint").alias("readings"),
        )
    )


def silent_devices(
    registry: DataFrame, clean: DataFrame, vitals: DataFrame, as_of: str, days: int = 7
) -> DataFrame:
    """Devices in service at ``as_of`` with no reading in the ``days`` before it."""
    as_of_ts = F.lit(as_of).cast("timestamp")
    since = as_of_ts - F.make_interval(days=F.lit(days))
    times = clean.select(F.col("device_id").cast("bigint").alias("device_id"), F.col("event_time").alias("_t")).unionByName(
        vitals.select("device_id", F.col("measured_at").alias("_t"))
    )
    before = times.where(F.col("_t") < as_of_ts)
    seen = before.groupBy("device_id").agg(
        F.max("_t").alias("last_seen"),
        F.count_if(F.col("_t") >= since).alias("_recent"),
    )
    in_service = registry.where(
        (F.col("registered_at") <= as_of_ts)
        & (F.col("retired_at").isNull() | (F.col("retired_at") > as_of_ts))
    )
    return (
        in_service.join(seen, "device_id", "left")
        .where(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
        .select("device_id", "device_kind", "user_id", "last_seen")
    )


# ---------------------------------------------------------------- anomalies


def anomaly_summary(labelled: DataFrame) -> DataFrame:
    """Readings, anomalies and anomaly rate per device and UTC day."""
    out = labelled.groupBy("device_id", utc_date(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
    )
    return out.withColumn("rate", F.col("anomalies") / F.col("readings"))


def user_anomaly_lookup(labelled: DataFrame, registry: DataFrame, users: DataFrame) -> DataFrame:
    """Flagged readings of the devices registered to the given users (a one-column table)."""
    owned = registry.where(F.col("user_id").isNotNull()).select("device_id", "user_id").join(
        users.select(F.col(users.columns[0]).cast("bigint").alias("user_id")).distinct(), "user_id", "left_semi"
    )
    flagged = labelled.where(F.col("is_anomaly"))
    return flagged.join(
        _small(owned.withColumnRenamed("device_id", "_rid")),
        F.col("device_id").cast("bigint") == F.col("_rid"),
    ).select(*LOG_POSITION, "device_id", "event_time", *METRICS, "user_id")


def anomaly_rate_by_firmware(labelled: DataFrame, registry: DataFrame) -> DataFrame:
    """Anomaly rate per hardware model and normalized firmware of registered devices."""
    per_device = labelled.groupBy(F.col("device_id").cast("bigint").alias("device_id")).agg(
        F.count(F.lit(1)).alias("_readings"), F.count_if(F.col("is_anomaly")).alias("_anomalies")
    )
    devices = registry.select("device_id", "hw_model", normalize_firmware(F.col("firmware")).alias("firmware"))
    out = per_device.join(devices, "device_id").groupBy("hw_model", "firmware").agg(
        F.count(F.lit(1)).alias("devices"),
        F.sum("_readings").alias("readings"),
        F.sum("_anomalies").alias("anomalies"),
    )
    return out.withColumn("rate", F.col("anomalies") / F.col("readings"))


def alerts_by_care_team(
    sensor_labelled: DataFrame, vital_labelled: DataFrame, registry: DataFrame, patients: DataFrame
) -> DataFrame:
    """Weekly labelled readings and anomalies per care team and person."""
    rows = sensor_labelled.select(
        F.col("device_id").cast("bigint").alias("device_id"), F.col("event_time").alias("_t"), "is_anomaly"
    ).unionByName(vital_labelled.select("device_id", F.col("measured_at").alias("_t"), "is_anomaly"))
    per_device_week = rows.groupBy("device_id", utc_monday(F.col("_t")).alias("week")).agg(
        F.count(F.lit(1)).alias("_readings"), F.count_if(F.col("is_anomaly")).alias("_anomalies")
    )
    owners = registry.where(F.col("user_id").isNotNull()).select("device_id", "user_id").join(
        patients.select("user_id", "care_team"), "user_id"
    )
    return (
        per_device_week.join(owners, "device_id")
        .groupBy("care_team", "user_id", "week")
        .agg(F.sum("_readings").alias("readings"), F.sum("_anomalies").alias("anomalies"))
    )


def device_drift(labelled: DataFrame) -> DataFrame:
    """Per device and UTC month: anomaly rate and metric means beside the device's previous month.

    The previous month is the device's latest earlier month with readings
    (null for its first).  A sensor whose means wander or whose anomaly rate
    climbs month over month is drifting.  The rows are aggregated per
    (device, month) first, so the window only sees one row per month.
    """
    month = F.trunc(utc_date(F.col("event_time")), "month").alias("month")
    aggs = [F.count(F.lit(1)).alias("readings"), F.count_if(F.col("is_anomaly")).alias("anomalies")]
    aggs += [F.avg(m).alias(f"mean_{m}") for m in METRICS]
    monthly = labelled.where(F.col("event_time").isNotNull()).groupBy("device_id", month).agg(*aggs)
    monthly = monthly.withColumn("rate", F.col("anomalies") / F.col("readings"))
    w = Window.partitionBy("device_id").orderBy("month")
    cols = ["device_id", "month", "readings", "anomalies", "rate",
            F.lag("month").over(w).alias("prev_month"),
            F.lag("rate").over(w).alias("prev_rate"),
            (F.col("rate") - F.lag("rate").over(w)).alias("rate_change")]
    for m in METRICS:
        cols += [F.col(f"mean_{m}"), (F.col(f"mean_{m}") - F.lag(f"mean_{m}").over(w)).alias(f"{m}_change")]
    return monthly.select(*cols)


def _peak(score: Column, micros: Column) -> Column:
    """Orders episodes' readings by score, then earliest time: the max is the peak."""
    return F.struct(score.alias("score"), (-micros).alias("neg_micros"))


def alert_episodes(
    labelled: DataFrame, gap_seconds: int = 3600, bucket_seconds: int = 3600
) -> DataFrame:
    """Merges each device's flagged readings into episodes, one alert per event.

    Flagged readings of a device, in time order, belong to one episode while
    each is at most ``gap_seconds`` after the previous one.  An episode has its
    first and last reading time, its number of flagged readings and its peak
    (highest score, earliest on ties).  ``episode`` numbers a device's
    episodes from 1 in time order.

    Readings are split into time buckets of ``bucket_seconds``: episodes are
    found inside each (device, bucket) with a window, and a per-bucket summary
    (one row per non-empty bucket, tiny next to the rows) decides whether a
    bucket's first episode continues the previous bucket's last one.  A
    device with a large share of the readings is thus never sorted in one task.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    flagged = labelled.where(F.col("is_anomaly") & F.col("event_time").isNotNull()).select(
        "device_id", F.unix_micros("event_time").alias("_us"), "score"
    )
    flagged = flagged.withColumn("_b", F.floor(F.col("_us") / F.lit(bucket_seconds * 1_000_000)))
    w_in = Window.partitionBy("device_id", "_b").orderBy("_us")
    starts = F.coalesce((F.col("_us") - F.lag("_us").over(w_in)) > gap, F.lit(True)).cast("int")
    local = flagged.withColumn("_starts", starts).withColumn(
        "_local", F.sum("_starts").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    # Written once: both the bucket summary and the final merge read the pieces.
    pieces = materialize(
        local.groupBy("device_id", "_b", "_local").agg(
            F.min("_us").alias("_first"),
            F.max("_us").alias("_last"),
            F.count(F.lit(1)).alias("_n"),
            F.max(_peak(F.col("score"), F.col("_us"))).alias("_peak"),
        ),
        "episode-pieces",
    )
    buckets = pieces.groupBy("device_id", "_b").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.max("_local").alias("_pieces")
    )
    w_across = Window.partitionBy("device_id").orderBy("_b")
    joins = F.coalesce((F.col("_first") - F.lag("_last").over(w_across)) <= gap, F.lit(False)).cast("int")
    buckets = buckets.withColumn("_joins", joins).withColumn("_new", F.col("_pieces") - F.col("_joins"))
    before = F.coalesce(
        F.sum("_new").over(w_across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    offsets = buckets.select("device_id", "_b", "_joins", before.alias("_offset"))
    numbered = pieces.join(offsets, ["device_id", "_b"]).withColumn(
        "episode", F.col("_offset") + F.col("_local") - F.col("_joins")
    )
    episodes = numbered.groupBy("device_id", "episode").agg(
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.sum("_n").alias("anomalies"),
        F.max("_peak").alias("_peak"),
    )
    return episodes.select(
        "device_id",
        "episode",
        F.timestamp_micros("_first").alias("episode_start"),
        F.timestamp_micros("_last").alias("episode_end"),
        F.floor((F.col("_last") - F.col("_first")) / 1_000_000).alias("duration_seconds"),
        "anomalies",
        F.col("_peak.score").alias("peak_score"),
        F.timestamp_micros(-F.col("_peak.neg_micros")).alias("peak_time"),
    )


# ---------------------------------------------------------------- vitals


def vitals_quality_report(normalized: DataFrame) -> DataFrame:
    """Tracker data-quality counts per vendor app and UTC day of fetch."""
    day = utc_date(F.col("fetched_at")).alias("day")
    per_key = normalized.groupBy("source_app", day, "device_id", "measured_at").agg(
        F.count(F.lit(1)).alias("_c"), F.count_if(F.col("systolic").isNull()).alias("_bp")
    )
    keyed = F.col("device_id").isNotNull() & F.col("measured_at").isNotNull()
    return per_key.groupBy("source_app", "day").agg(
        F.sum("_c").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("device_id").isNull(), F.col("_c"))), F.lit(0)).cast("bigint").alias("bad_device"),
        F.coalesce(F.sum(F.when(F.col("measured_at").isNull(), F.col("_c"))), F.lit(0)).cast("bigint").alias("bad_time"),
        F.sum("_bp").alias("bad_pressure"),
        F.coalesce(F.sum(F.when(keyed, F.col("_c") - 1)), F.lit(0)).cast("bigint").alias("repeats"),
    )


def patient_vitals_daily(vitals: DataFrame, registry: DataFrame, patients: DataFrame) -> DataFrame:
    """Per person and local calendar day: readings, mean heart rate, max systolic, min diastolic."""
    owners = (
        registry.where(F.col("user_id").isNotNull())
        .select("device_id", "user_id")
        .join(patients.select("user_id", "timezone"), "user_id")
    )
    hr = F.col("heart_rate")
    rows = vitals.join(_small(owners), "device_id").select(
        "user_id",
        local_date(F.col("measured_at"), F.col("timezone")).alias("day"),
        F.when(~F.isnan(hr), hr).alias("_hr"),
        "systolic",
        "diastolic",
    )
    return rows.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("_hr").alias("mean_heart_rate"),
        F.max("systolic").alias("max_systolic"),
        F.min("diastolic").alias("min_diastolic"),
    )


# ---------------------------------------------------------------- consumers


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each (group, topic, partition)'s latest commit: latest time, ties the larger offset."""
    best = F.max(F.struct("committed_at", "committed_offset")).alias("_c")
    return commits.groupBy("group_id", "topic", "kafka_partition").agg(best).select(
        "group_id",
        "topic",
        "kafka_partition",
        F.col("_c.committed_offset").alias("committed_offset"),
        F.col("_c.committed_at").alias("committed_at"),
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """How far each group's latest commit trails the end of each log partition."""
    ends = messages.groupBy("topic", "kafka_partition").agg(
        (F.max("log_offset") + 1).alias("log_end")
    )
    return (
        latest_commits(commits)
        .join(ends, ["topic", "kafka_partition"], "left")
        .select(
            "group_id",
            "topic",
            "kafka_partition",
            "committed_offset",
            "committed_at",
            "log_end",
            (F.col("log_end") - F.col("committed_offset")).alias("lag"),
        )
    )


def commit_resets(commits: DataFrame) -> DataFrame:
    """Commits that moved a group back to an earlier offset than its previous commit."""
    keys = ["group_id", "topic", "kafka_partition"]
    distinct = commits.select(*keys, "committed_at", "committed_offset").distinct()
    w = Window.partitionBy(*keys).orderBy("committed_at", "committed_offset")
    with_prev = distinct.withColumn("previous_offset", F.lag("committed_offset").over(w))
    return with_prev.where(F.col("committed_offset") < F.col("previous_offset")).select(
        *keys,
        "committed_at",
        "committed_offset",
        "previous_offset",
        (F.col("previous_offset") - F.col("committed_offset")).alias("drop"),
    )


def fault_recall(labelled: DataFrame, faults: DataFrame) -> DataFrame:
    """Per fault kind: reported faults, those with readings, those with a flagged one, and flags inside and outside.

    A reading lies in a fault of its device from ``started_at`` to ``ended_at``, both included; without an
    end the fault is still open. A reading is compared only with the faults of its device that touch its day.
    Rows outside all faults are counted as a device's total less those inside, so only readings within
    faults are stored.
    """
    fault = ["device_id", "fault_kind", "started_at", "ended_at"]
    faults = faults.select(F.col("device_id").cast("bigint").alias("device_id"), *fault[1:]).groupBy(*fault).agg(F.count("*").alias("copies"))
    rows = labelled.select(*LOG_POSITION, F.col("device_id").cast("bigint").alias("device_id"), "event_time", "is_anomaly")
    during = F.col("event_time").between(F.col("started_at"), F.coalesce("ended_at", "event_time"))
    day = lambda at: F.floor(F.unix_seconds(at) / 86_400)
    dated = rows.withColumn("_day", day(F.col("event_time")))
    touches = F.col("_day").between(day(F.col("started_at")), F.coalesce(day(F.col("ended_at")), "_day"))
    by_day = dated.select("device_id", "_day").distinct().join(faults, "device_id").where(touches)
    inside = materialize(dated.join(by_day, ["device_id", "_day"]).where(during).drop("_day"), "in-faults")
    flagged = F.max(F.col("is_anomaly").cast("int")).alias("flagged")
    seen = inside.groupBy(*fault, "copies").agg(flagged)
    by_kind = inside.groupBy("fault_kind", *LOG_POSITION).agg(flagged)
    held = inside.groupBy("device_id", *LOG_POSITION).agg(flagged)
    # Readings inside count against the device's total.
    total = rows.groupBy("device_id").agg(F.count("*").alias("n"), F.count_if("is_anomaly").alias("flagged"))
    less = held.groupBy("device_id").agg((-F.count("*")).alias("n"), (-F.sum("flagged")).alias("flagged"))
    outside = total.unionByName(less).join(faults.select("device_id", "fault_kind").distinct(), "device_id")
    parts = [
        faults.select("fault_kind", F.col("copies").alias("faults")),
        seen.select("fault_kind", F.col("copies").alias("observed"), (F.col("copies") * F.col("flagged")).alias("detected")),
        by_kind.select("fault_kind", F.lit(1).alias("readings"), "flagged"),
        outside.select("fault_kind", F.col("n").alias("outside_readings"), F.col("flagged").alias("outside_flagged")),
    ]
    names = ["faults", "observed", "detected", "readings", "flagged", "outside_readings", "outside_flagged"]
    sums = [part.groupBy("fault_kind").agg(*[F.sum(c).alias(c) for c in part.columns[1:]]) for part in parts]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sums)
    found = together.groupBy("fault_kind").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in names])
    recall = F.when(F.col("observed") > 0, F.col("detected") / F.col("observed")).alias("recall")
    return found.select("fault_kind", *names[:3], recall, *names[3:])
