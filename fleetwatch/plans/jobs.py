"""Ready-to-run batch jobs: each takes a session and the folder of raw tables.

Every function here reads the raw Parquet tables from ``data_dir`` (one
``<table>.parquet`` per table), runs one job of the service with its default
parameters and returns the result as a DataFrame.  Jobs that store tables
(history, models, alerts, quarantine) write below a fresh folder under the
session's checkpoint directory (``spark.checkpoint.dir``), which must be
shared storage on a cluster.
"""

from __future__ import annotations

import secrets
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import materialize, scratch_path
from fleetwatch.functions.readings import METRICS
from fleetwatch.functions.vitals import parse_device_id
from fleetwatch.operators import alerts as alert_table
from fleetwatch.operators import lake, reports
from fleetwatch.operators import models as model_table
from fleetwatch.operators.baseline import BASELINE_DAYS, level_shifts, personal_baseline
from fleetwatch.operators.context import vitals_in_context
from fleetwatch.operators.erasure import BUCKETS, DeviceStore, devices_of
from fleetwatch.operators.fields import payload_fields
from fleetwatch.operators.people import peer_comparison, research_export
from fleetwatch.operators.profiles import chat_profiles, store_profiles
from fleetwatch.operators.publish import publish
from fleetwatch.operators.forest import filter_anomalies
from fleetwatch.operators.mqtt import mqtt_ingest, payload_quarantine, topic_filter
from fleetwatch.operators.readings import (
    CLEAN_COLUMNS,
    LOG_POSITION,
    READING_COLUMNS,
    assemble_features,
    decode_readings,
    dedupe_readings,
    encode_readings,
    event_times,
    project_features,
    quarantine_of_devices,
    clean_of,
    parsed_messages,
    quarantined,
    training_cap,
)
from fleetwatch.operators.recovery import recover_into_history
from fleetwatch.operators.unify import plausibility_check, unify_metrics
from fleetwatch.operators.vitals import (
    VITAL_COLUMNS,
    keyed,
    latest_per_key,
    merge_upsert,
    unkeyed,
    vitals_dedupe,
    vitals_normalize,
)
from fleetwatch.plans import detection, monthly, promotion, resumable
from fleetwatch.plans.apply import per_device_apply, reading_dew_point
from fleetwatch.sources.log import consumed_offsets, replay_source
from fleetwatch.sources.tables import read_table

DEFAULT_CUT = "2024-07-01T00:00:00Z"
QUARTERS = ("2024-04-01T00:00:00Z", "2024-07-01T00:00:00Z", "2024-10-01T00:00:00Z", "2025-01-01T00:00:00Z")
DEFAULT_AS_OF = "2025-01-01T00:00:00Z"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sensor readings (decoded, usable, copies and retries removed)."""
    return dedupe_readings(_t(spark, data_dir, "sensor_messages"))


def current_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return vitals_dedupe(_t(spark, data_dir, "vitals_feed"))


def _set_aside(messages: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """(quarantine, clean readings): the unusable messages are written to ``folder``; each message is parsed once."""
    parsed = materialize(parsed_messages(messages), "parsed")
    path = f"{folder}/quarantine"
    quarantined(parsed).write.mode("errorifexists").parquet(path)
    return messages.sparkSession.read.parquet(path), clean_of(parsed)


# ---------------------------------------------------------------- ingest


def decode_readings_job(spark, data_dir):
    return decode_readings(_t(spark, data_dir, "sensor_messages"))


def event_time_job(spark, data_dir):
    """Each distinct message's epoch seconds and the UTC event time made from them."""
    return event_times(_t(spark, data_dir, "sensor_messages"))


def project_features_job(spark, data_dir):
    """The device key and the three metrics of every clean reading."""
    return project_features(clean_readings(spark, data_dir))


def quarantine_bad_messages_job(spark, data_dir):
    """Writes the quarantine and the clean readings side by side; returns the quarantine."""
    messages = _t(spark, data_dir, "sensor_messages")
    folder = scratch_path(spark, "ingest")
    unusable, clean = _set_aside(messages, folder)
    clean.write.mode("errorifexists").parquet(f"{folder}/readings")
    return unusable


def recover_quarantined_job(spark, data_dir, table: str = "quarantined_messages"):
    """Stores readings and quarantine, then moves the messages that can be repaired from one to the other."""
    folder = scratch_path(spark, "recovery")
    unusable, clean = _set_aside(_t(spark, data_dir, "sensor_messages"), folder)
    lake.write_partitioned(clean, f"{folder}/readings", ["device_id"], ["event_time"])
    lake.write_snapshot(unusable, f"{folder}/{table}", table, ["reason"], ["broker_time"])
    return recover_into_history(spark, table, f"{folder}/{table}", f"{folder}/readings")


def payload_fields_job(spark, data_dir):
    """Every field that devices put into their messages, with its kinds of value."""
    return payload_fields(_t(spark, data_dir, "sensor_messages"))


def dedupe_readings_job(spark, data_dir):
    return clean_readings(spark, data_dir)


def assemble_features_job(spark, data_dir):
    return assemble_features(_t(spark, data_dir, "sensor_messages"))


def encode_readings_job(spark, data_dir):
    return encode_readings(clean_readings(spark, data_dir))


def publish_readings_job(spark, data_dir, topic: str = "iot-data"):
    """Publishes to a Parquet message sink (one file per sink partition) and reads it back."""
    folder = scratch_path(spark, "published")
    publish(clean_readings(spark, data_dir), topic, fmt="parquet", path=folder)
    return spark.read.parquet(folder).select("topic", "msg_key", "value")


def vitals_normalize_job(spark, data_dir):
    return vitals_normalize(_t(spark, data_dir, "vitals_feed"))


def vitals_dedupe_job(spark, data_dir):
    return current_vitals(spark, data_dir)


def unify_metrics_job(spark, data_dir):
    return unify_metrics(
        clean_readings(spark, data_dir),
        current_vitals(spark, data_dir),
        _t(spark, data_dir, "metric_catalog"),
    )


def plausibility_check_job(spark, data_dir):
    catalog = _t(spark, data_dir, "metric_catalog")
    return plausibility_check(unify_metrics_job(spark, data_dir), catalog)


def topic_filter_job(spark, data_dir):
    return topic_filter(_t(spark, data_dir, "mqtt_packets"))


def mqtt_ingest_job(spark, data_dir):
    """Writes unusable payloads to a quarantine folder; returns the ingested readings."""
    packets = _t(spark, data_dir, "mqtt_packets")
    folder = scratch_path(spark, "mqtt")
    payload_quarantine(packets).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return mqtt_ingest(packets)


def registry_check_job(spark, data_dir):
    return reports.registry_check(clean_readings(spark, data_dir), _t(spark, data_dir, "device_registry"))


def replay_source_job(spark, data_dir, group="trainer", topic="iot-data", mode="committed"):
    return replay_source(
        _t(spark, data_dir, "sensor_messages"), _t(spark, data_dir, "consumer_commits"), group, topic, mode
    )


def training_cap_job(spark, data_dir, n: int = 10000):
    return training_cap(clean_readings(spark, data_dir), n).select(*LOG_POSITION, *READING_COLUMNS)


# ---------------------------------------------------------------- history tables


def lake_write_job(spark, data_dir, table: str = "sensor_readings"):
    """Quarantines unusable messages and lands clean readings as a table partitioned by device."""
    messages = _t(spark, data_dir, "sensor_messages")
    folder = scratch_path(spark, "lake")
    _, clean = _set_aside(messages, folder)
    return lake.write_snapshot(
        clean, f"{folder}/{table}", table, ["device_id"], ["event_time"]
    ).select(*CLEAN_COLUMNS)


def lake_compact_job(spark, data_dir, table: str = "sensor_readings"):
    folder = scratch_path(spark, "lake")
    lake.write_snapshot(clean_readings(spark, data_dir), f"{folder}/{table}", table, ["device_id"], ["event_time"])
    return lake.compact(spark, table, f"{folder}/{table}", ["device_id"], ["event_time"]).select(*CLEAN_COLUMNS)


def vitals_lake_write_job(spark, data_dir, table: str = "iot_data"):
    """Quarantines rows without device or time; stores current vitals partitioned by device."""
    normalized = vitals_normalize(_t(spark, data_dir, "vitals_feed"))
    folder = scratch_path(spark, "vitals_lake")
    unkeyed(normalized).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    current = latest_per_key(keyed(normalized))
    return lake.write_snapshot(current, f"{folder}/{table}", table, ["device_id"], ["measured_at"]).select(
        *VITAL_COLUMNS
    )


def vitals_device_preview_job(spark, data_dir, device: str | None = None, n: int = 10):
    stored = vitals_lake_write_job(spark, data_dir)
    if device is None:
        smallest = stored.agg(F.min("device_id")).first()[0]
        device = f"device_{smallest}"
    wanted = spark.range(1).select(parse_device_id(F.lit(device)).alias("d")).first()[0]
    if wanted is None:
        return stored.limit(0)
    return stored.where(F.col("device_id") == F.lit(wanted)).orderBy("measured_at").limit(n)


def _default_device(clean: DataFrame) -> int:
    return clean.agg(F.min("device_id")).first()[0]


def lake_register_job(spark, data_dir, table: str = "iot_readings"):
    """Lands clean readings as plain partitioned files, then declares a SQL table over them.

    The table is created over the written folder, its partition folders are
    recovered, and the rows are returned as SQL reads them through ``table``.
    """
    folder = scratch_path(spark, "lake_register")
    path = f"{folder}/{table}"
    clean = clean_readings(spark, data_dir).select(*CLEAN_COLUMNS)
    lake.write_partitioned(clean, path, ["device_id"], ["event_time"])
    lake.register_snapshot(spark, table, path, time.time_ns() // 1000, clean.schema, ["device_id"])
    return spark.sql(f"SELECT * FROM `{table}`").select(*CLEAN_COLUMNS)


def lake_recover_partitions_job(spark, data_dir, table: str = "iot_readings"):
    """Declares a table over landed files, recovers its partition folders, counts rows per folder.

    A table declared over existing folders lists none of them (and reads no
    rows) until its partitions are recovered.
    """
    folder = scratch_path(spark, "lake_partitions")
    path = f"{folder}/{table}"
    clean = clean_readings(spark, data_dir).select(*CLEAN_COLUMNS)
    lake.write_partitioned(clean, path, ["device_id"], ["event_time"])
    name = lake.new_table_name(table)
    lake.create_external_table(spark, name, path, clean.schema, ["device_id"])
    lake.recover_partitions(spark, name)
    return lake.partition_counts(spark, name, ["device_id"])


def device_lookup_job(spark, data_dir, device_id: int | None = None, table: str = "sensor_readings"):
    """All readings of one device, read from that device's partition of the history table."""
    stored = lake_write_job(spark, data_dir, table)
    device_id = _default_device(stored) if device_id is None else device_id
    return lake.device_rows(spark, table, device_id).select(*LOG_POSITION, *READING_COLUMNS)


def device_preview_job(spark, data_dir, device_id: int | None = None, n: int = 10, table: str = "sensor_readings"):
    rows = device_lookup_job(spark, data_dir, device_id, table)
    return rows.orderBy("event_time", *LOG_POSITION).limit(n)


def retention_tiering_job(spark, data_dir, as_of: str = "2024-12-31"):
    folder = scratch_path(spark, "tiers")
    clean = materialize(clean_readings(spark, data_dir).select(*CLEAN_COLUMNS))
    return lake.retention_tiering(clean, as_of, folder)


def lake_merge_upsert_job(spark, data_dir, cut: str = DEFAULT_CUT, table: str = "vitals_history"):
    """Stores the history up to ``cut``, then merges the later pulls into it; only folders with devices among them are rewritten."""
    normalized = keyed(vitals_normalize(_t(spark, data_dir, "vitals_feed")))
    cut_ts = F.lit(cut).cast("timestamp")
    history = DeviceStore(spark, f"{scratch_path(spark, 'vitals_merge')}/{table}", table, BUCKETS)
    history.fill(latest_per_key(normalized.where(F.col("fetched_at") <= cut_ts)))
    history.merge(normalized.where(F.col("fetched_at") > cut_ts), merge_upsert)
    return history.read().select(*[c for c in VITAL_COLUMNS if c != "source_app"])


# ---------------------------------------------------------------- models


def detect_anomalies_job(spark, data_dir):
    return detection.detect_anomalies(clean_readings(spark, data_dir))


def unusual_readings_job(spark, data_dir):
    """Raw log to stored alerts: quarantine, clean, label, keep and store the flagged rows."""
    messages = _t(spark, data_dir, "sensor_messages")
    folder = scratch_path(spark, "unusual")
    _, clean = _set_aside(messages, folder)
    labelled = detection.detect_anomalies(clean)
    alerts = filter_anomalies(labelled).drop("is_anomaly")
    alerts.write.mode("errorifexists").parquet(f"{folder}/alerts")
    return spark.read.parquet(f"{folder}/alerts")


def filter_anomalies_job(spark, data_dir):
    """The clean readings labelled unusual for their own device."""
    return filter_anomalies(detect_anomalies_job(spark, data_dir)).drop("is_anomaly")


def label_anomalies_job(spark, data_dir):
    """Every clean reading's score, threshold and -1/+1 prediction under its own device's forest."""
    return detection.label_anomalies(clean_readings(spark, data_dir))


def anomaly_score_job(spark, data_dir):
    return detection.anomaly_score(clean_readings(spark, data_dir))


def contamination_threshold_job(spark, data_dir, contamination: float = 0.1):
    return detection.contamination_threshold(clean_readings(spark, data_dir), contamination)


def train_test_split_job(spark, data_dir, share: float = 0.2, seed: int = 42):
    split = detection.split_readings(clean_readings(spark, data_dir), share, seed)
    return split.select(*LOG_POSITION, "device_id", "part")


def fit_device_models_job(spark, data_dir):
    clean = clean_readings(spark, data_dir)
    split = materialize(detection.split_readings(clean))
    train = split.where(F.col("part") == "train").drop("part")
    return detection.fit_device_models(train, scratch_path(spark, "models"), stored=True)


def _train_part(clean: DataFrame, stored: bool = False) -> DataFrame:
    split = materialize(detection.split_readings(clean, stored=stored))
    return split.where(F.col("part") == "train").drop("part")


def model_load_job(spark, data_dir, cut: str = DEFAULT_CUT):
    """Two training runs (before ``cut``, then all), then each device's latest committed model."""
    root = scratch_path(spark, "models")
    clean = materialize(clean_readings(spark, data_dir).select(*LOG_POSITION, *READING_COLUMNS))
    detection.fit_device_models(_train_part(clean.where(F.col("event_time") < F.lit(cut).cast("timestamp")), stored=True), root, stored=True)
    detection.fit_device_models(_train_part(clean, stored=True), root, stored=True)
    return model_table.latest_models(spark, root).select("device_id", "model_version", "n_train", "threshold")


def model_save_job(spark, data_dir, cut: str = DEFAULT_CUT):
    """Stores one model per device twice (readings before ``cut``, then all readings).

    Returns each device's stored current model as read back from the model
    table, with the version it replaced: devices trained in both runs show
    the first run's version there, devices first seen after ``cut`` none.
    """
    root = scratch_path(spark, "models")
    clean = materialize(clean_readings(spark, data_dir).select(*LOG_POSITION, *READING_COLUMNS))
    detection.fit_device_models(_train_part(clean.where(F.col("event_time") < F.lit(cut).cast("timestamp")), stored=True), root, stored=True)
    detection.fit_device_models(_train_part(clean, stored=True), root, stored=True)
    current = model_table.latest_models(spark, root).select(
        "device_id",
        "model_version",
        "n_train",
        "sample_size",
        "n_trees",
        F.octet_length("feature").alias("n_nodes"),
        "threshold",
    )
    replaced = model_table.replaced_versions(spark, root).select("device_id", "replaced_version")
    return current.join(replaced, "device_id", "left")


def predict_with_models_job(spark, data_dir, cut: str = DEFAULT_CUT):
    """Models fitted on readings before ``cut``; readings from ``cut`` on labelled with them."""
    root = scratch_path(spark, "models")
    cut_ts = F.lit(cut).cast("timestamp")
    clean = materialize(clean_readings(spark, data_dir).select(*LOG_POSITION, *READING_COLUMNS))
    detection.fit_device_models(_train_part(clean.where(F.col("event_time") < cut_ts), stored=True), root, stored=True).count()
    return detection.predict_with_models(clean.where(F.col("event_time") >= cut_ts), root)


def promote_models_job(spark, data_dir, old_cut: str = DEFAULT_CUT, new_cut: str = QUARTERS[2]):
    """Models trained up to two instants, tried against one another on the readings after both."""
    root = scratch_path(spark, "models")
    clean = materialize(clean_readings(spark, data_dir).select(*LOG_POSITION, *READING_COLUMNS))
    before = lambda cut: _train_part(clean.where(F.col("event_time") < F.lit(cut).cast("timestamp")), stored=True)
    old, new = [promotion.train_version(before(cut), root) for cut in (old_cut, new_cut)]
    return promotion.promote(clean.where(F.col("event_time") >= F.lit(new_cut).cast("timestamp")), root, old, new)


def holdout_evaluation_job(spark, data_dir):
    return detection.holdout_evaluation(clean_readings(spark, data_dir), scratch_path(spark, "models"))


def retrain_from_history_job(spark, data_dir, as_of: str = DEFAULT_AS_OF):
    history = clean_readings(spark, data_dir).where(F.col("event_time") < F.lit(as_of).cast("timestamp"))
    return detection.retrain_report(history.select(*LOG_POSITION, *READING_COLUMNS), scratch_path(spark, "models"))


def offline_training_job(spark, data_dir, group: str = "trainer", topic: str = "iot-data", cap: int = 10000, commits_path: str | None = None):
    """Replay from the trainer's commits, cap, split, fit, store models, commit what was trained on.

    The commits are appended to ``commits_path`` (default: beside the models).
    """
    folder = scratch_path(spark, "trainer")
    replayed = materialize(replay_source(_t(spark, data_dir, "sensor_messages"), _t(spark, data_dir, "consumer_commits"), group, topic))
    readings = materialize(dedupe_readings(replayed))
    capped = materialize(training_cap(readings, cap).select(*LOG_POSITION, *READING_COLUMNS))
    report = detection.retrain_report(capped, f"{folder}/models")
    unused = readings.join(capped.select(*LOG_POSITION), LOG_POSITION, "left_anti")
    consumed_offsets(replayed, group, topic, unused).write.mode("append").parquet(commits_path or f"{folder}/commits")
    return report


def resumable_training_job(spark, data_dir, topic: str = "iot-data", run_times: tuple[str, ...] = QUARTERS):
    """The periodic trainer's runs one after the other, each on the messages since the last one's commit."""
    root = scratch_path(spark, "trainer")
    for run_at in run_times:
        resumable.train_next(_t(spark, data_dir, "sensor_messages"), root, run_at, topic)
    return resumable.training_runs(spark, root)


def per_device_apply_job(spark, data_dir):
    """A per-device pandas function (dew point per reading) applied to every device's readings."""
    rows = clean_readings(spark, data_dir).select(*LOG_POSITION, "device_id", "temperature", "humidity")
    return per_device_apply(rows, "device_id", reading_dew_point, rows_per_group=1_000_000, id_cols=list(LOG_POSITION))


def detect_vital_anomalies_job(spark, data_dir):
    return detection.detect_vital_anomalies(current_vitals(spark, data_dir))


def personal_vital_alerts_job(spark, data_dir):
    """Each month's vitals labelled by a model of the person's earlier months; models and alerts are stored."""
    return monthly.personal_vital_alerts(current_vitals(spark, data_dir), _t(spark, data_dir, "device_registry"), scratch_path(spark, "monthly"))


# ---------------------------------------------------------------- reports


def quarantine_summary_job(spark, data_dir):
    return reports.quarantine_summary(_t(spark, data_dir, "sensor_messages"))


def duplicate_report_job(spark, data_dir):
    messages = _t(spark, data_dir, "sensor_messages")
    return reports.duplicate_report(messages, dedupe_readings(messages))


def late_arrival_report_job(spark, data_dir):
    return reports.late_arrival_report(clean_readings(spark, data_dir))


def silent_devices_job(spark, data_dir, as_of: str = DEFAULT_AS_OF, days: int = 7):
    return reports.silent_devices(
        _t(spark, data_dir, "device_registry"),
        clean_readings(spark, data_dir),
        current_vitals(spark, data_dir),
        as_of,
        days,
    )


def device_outages_job(spark, data_dir, gap_seconds: int = 6 * 3600):
    return reports.device_outages(clean_readings(spark, data_dir), gap_seconds)


def fleet_inventory_job(spark, data_dir):
    return reports.fleet_inventory(
        _t(spark, data_dir, "device_registry"), clean_readings(spark, data_dir), current_vitals(spark, data_dir)
    )


def misrouted_messages_job(spark, data_dir, main_topic: str = "iot-data"):
    return reports.misrouted_messages(clean_readings(spark, data_dir), main_topic)


def offset_gaps_job(spark, data_dir):
    return reports.offset_gaps(_t(spark, data_dir, "sensor_messages"))


def alerts_by_care_team_job(spark, data_dir):
    return reports.alerts_by_care_team(
        detect_anomalies_job(spark, data_dir),
        detect_vital_anomalies_job(spark, data_dir),
        _t(spark, data_dir, "device_registry"),
        _t(spark, data_dir, "patients"),
    )


def anomaly_rate_by_firmware_job(spark, data_dir):
    return reports.anomaly_rate_by_firmware(detect_anomalies_job(spark, data_dir), _t(spark, data_dir, "device_registry"))


def fault_recall_job(spark, data_dir):
    """How many reported sensor faults the detector notices, beside how often it flags the same sensors otherwise."""
    return reports.fault_recall(detect_anomalies_job(spark, data_dir), _t(spark, data_dir, "fault_log"))


def device_drift_job(spark, data_dir):
    """Each device's monthly anomaly rate and metric means beside its previous month's."""
    return reports.device_drift(detect_anomalies_job(spark, data_dir))


def alert_episodes_job(spark, data_dir, gap_seconds: int = 3600):
    """Each device's flagged readings merged into episodes: one alert per event, with its peak."""
    return detection.alert_episodes(clean_readings(spark, data_dir), gap_seconds)


def vitals_quality_report_job(spark, data_dir):
    return reports.vitals_quality_report(vitals_normalize(_t(spark, data_dir, "vitals_feed")))


def anomaly_summary_job(spark, data_dir):
    return reports.anomaly_summary(detect_anomalies_job(spark, data_dir))


def user_anomaly_lookup_job(spark, data_dir, user_id: int | None = None):
    """Anomalies of one person (default: the smallest user id that owns a device)."""
    registry = _t(spark, data_dir, "device_registry")
    if user_id is None:
        user_id = registry.agg(F.min("user_id")).first()[0]
    users = spark.range(1).select(F.lit(user_id).cast("bigint").alias("user_id"))
    # A device's labels depend on its own readings only, so no other device is fitted.
    own = registry.where(F.col("user_id") == user_id).select(F.col("device_id").cast("int").alias("device_id")).distinct()
    labelled = detection.detect_anomalies(clean_readings(spark, data_dir).join(own, "device_id", "left_semi"))
    return reports.user_anomaly_lookup(labelled, registry, users)


def alert_history_job(spark, data_dir, users: list[int] | None = None):
    """Stores the alerts of both feeds under their persons, then looks up those of ``users`` (default: everyone)."""
    registry = _t(spark, data_dir, "device_registry")
    path = f"{scratch_path(spark, 'alerts')}/history"
    sensor = alert_table.alerts_by_metric(detect_anomalies_job(spark, data_dir), "sensor", "event_time", METRICS, registry)
    tracker = alert_table.alerts_by_metric(detect_vital_anomalies_job(spark, data_dir), "tracker", "measured_at", detection.VITAL_FEATURES, registry)
    alert_table.store_alerts(sensor.unionByName(tracker), path)
    return alert_table.alerts_of(spark, path, users)


def distinct_devices_job(spark, data_dir):
    return reports.distinct_devices(clean_readings(spark, data_dir))


def device_daily_stats_job(spark, data_dir):
    return reports.device_daily_stats(clean_readings(spark, data_dir))


def device_normal_range_job(spark, data_dir):
    return reports.device_normal_range(clean_readings(spark, data_dir))


def patient_vitals_daily_job(spark, data_dir):
    return reports.patient_vitals_daily(
        current_vitals(spark, data_dir), _t(spark, data_dir, "device_registry"), _t(spark, data_dir, "patients")
    )


def personal_baseline_job(spark, data_dir, days: int = BASELINE_DAYS):
    """Stores the unified metrics of both feeds, then sets each person's days beside their own four weeks before."""
    path = f"{scratch_path(spark, 'metrics')}/unified"
    unify_metrics_job(spark, data_dir).write.mode("errorifexists").parquet(path)
    registry, patients = _t(spark, data_dir, "device_registry"), _t(spark, data_dir, "patients")
    return personal_baseline(spark.read.parquet(path), registry, patients, days)


def level_shifts_job(spark, data_dir, min_days: int = 7):
    """The day on which each person's normal level of a metric moved most."""
    return level_shifts(personal_baseline_job(spark, data_dir), _t(spark, data_dir, "metric_catalog"), min_days)


def chat_profiles_job(spark, data_dir, as_of: str = DEFAULT_AS_OF, days: int = 90):
    """One stored record per person with their latest metrics, usual range and number of recent alerts."""
    labelled = [
        detect_anomalies_job(spark, data_dir).select("device_id", "event_time", "is_anomaly"),
        detect_vital_anomalies_job(spark, data_dir).select("device_id", F.col("measured_at").alias("event_time"), "is_anomaly"),
    ]
    registry, patients = _t(spark, data_dir, "device_registry"), _t(spark, data_dir, "patients")
    profiles = chat_profiles(unify_metrics_job(spark, data_dir), labelled[0].union(labelled[1]), registry, patients, as_of, days)
    return store_profiles(profiles, f"{scratch_path(spark, 'profiles')}/people")


def peer_comparison_job(spark, data_dir):
    """Each person's usual vitals among people of their sex and age group."""
    registry, patients = _t(spark, data_dir, "device_registry"), _t(spark, data_dir, "patients")
    return peer_comparison(current_vitals(spark, data_dir), registry, patients)


def research_export_job(spark, data_dir, secret: str | None = None, k: int = 5):
    """Writes all vitals under pseudonyms and reads the export back; without a ``secret``, one is drawn and forgotten."""
    registry, patients = _t(spark, data_dir, "device_registry"), _t(spark, data_dir, "patients")
    path = f"{scratch_path(spark, 'export')}/vitals"
    exported = research_export(current_vitals(spark, data_dir), registry, patients, secret or secrets.token_hex(32), k)
    exported.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def erase_person_job(spark, data_dir, users: list[int] | None = None):
    """Fills the stores of readings, vitals, quarantines and models, erases ``users`` from all, counts what is left.

    Default: the owner of the smallest device id that has one.
    """
    registry = _t(spark, data_dir, "device_registry")
    if users is None:
        first = registry.where("user_id is not null").agg(F.min_by("user_id", "device_id")).first()[0]
        users = [] if first is None else [first]
    messages, folder = _t(spark, data_dir, "sensor_messages"), scratch_path(spark, "stores")
    clean = materialize(clean_readings(spark, data_dir).select(*CLEAN_COLUMNS))
    vitals = vitals_normalize(_t(spark, data_dir, "vitals_feed"))
    rows = {
        "readings": (clean, None),
        "vitals": (latest_per_key(keyed(vitals)), None),
        "quarantine": (quarantine_of_devices(messages), BUCKETS),
        "vitals_quarantine": (unkeyed(vitals), BUCKETS),
        "models": (detection.fitted_models(_train_part(clean, stored=True), stored=True), BUCKETS),
    }
    devices, left = devices_of(registry, users), []
    for name, (table, buckets) in rows.items():
        store = DeviceStore(spark, f"{folder}/{name}", name, buckets)
        store.fill(table)
        store.erase(devices)
        left.append(store.read().groupBy(F.lit(name).alias("store"), F.col("device_id").cast("bigint").alias("device_id")).agg(F.count("*").alias("rows_left")))
    return reduce(DataFrame.unionByName, left)


def vitals_in_context_job(spark, data_dir, max_age_seconds: int = 86_400):
    """Each tracker reading beside the latest room conditions at its owner's sensors, to tell heat from fever."""
    registry = _t(spark, data_dir, "device_registry")
    return vitals_in_context(current_vitals(spark, data_dir), clean_readings(spark, data_dir), registry, max_age_seconds)


def consumer_lag_job(spark, data_dir):
    return reports.consumer_lag(_t(spark, data_dir, "consumer_commits"), _t(spark, data_dir, "sensor_messages"))


def commit_resets_job(spark, data_dir):
    return reports.commit_resets(_t(spark, data_dir, "consumer_commits"))


__all__ = [n for n in dir() if n.endswith("_job")] + ["clean_readings", "current_vitals"]
