"""Streaming jobs over the landed log and feeds, run until the input is drained.

Each ``*_run(spark, data_dir)`` streams the raw table(s) in ``data_dir`` with
``trigger(availableNow=True)``, keeps its checkpoint and output tables under a
fresh folder of the session's checkpoint directory, and returns the stored
result.  The same handlers run unchanged on a Kafka source and a continuous
trigger; only the reader and the trigger differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch.config import materialize, scratch_path
from fleetwatch.functions.readings import METRICS
from fleetwatch.functions.timeparts import utc_date
from fleetwatch.operators import models as model_table
from fleetwatch.operators.mqtt import bridge_messages, decoded_packets
from fleetwatch.operators.readings import LOG_POSITION, READING_COLUMNS, dedupe_readings
from fleetwatch.operators.unify import unify_metrics
from fleetwatch.operators.vitals import VITAL_COLUMNS, keyed, latest_per_key, unkeyed, vitals_normalize
from fleetwatch.plans import detection
from fleetwatch.plans.jobs import DEFAULT_CUT, _train_part
from fleetwatch.functions.readings import usable
from fleetwatch.sources.log import MESSAGE_COLUMNS, MESSAGE_SCHEMA, stream_source
from fleetwatch.sources.tables import read_table, table_path
from fleetwatch.streaming.ingest import SensorIngest, run_available
from fleetwatch.streaming.monitor import LiveMonitor
from fleetwatch.streaming.samples import DeviceSamples
from fleetwatch.streaming.tables import BatchTable

#: Landed files that one micro-batch takes, at most.
FILES_PER_BATCH = 64
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("device_id", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A file stream over one landed table (its schema taken from the files).

    A table landed as a folder is streamed file by file; a table that is a
    single file is streamed from its folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    static = read_table(spark, data_dir, name)
    reader = spark.readStream.schema(static.schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    files = static.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").split("/")[-1]):
        return reader.option("pathGlobFilter", path.rstrip("/").split("/")[-1]).parquet(data_dir)
    return reader.parquet(path)


def _ingest(spark: SparkSession, data_dir: str, root: str, steps=()) -> SensorIngest:
    ingest = SensorIngest(f"{root}/ingest", steps=tuple(steps))
    run_available(_stream(spark, data_dir, "sensor_messages"), f"{root}/checkpoints/sensor", ingest.process)
    return ingest


# ---------------------------------------------------------------- log and history


class TopicMessages:
    """A topic's messages, each log position once, however late or often it is delivered.

    Replays repeat the whole record, broker time included, so only the stored messages of a batch's
    broker dates are looked at.
    """

    def __init__(self, root: str, topic: str = "iot-data"):
        schema = T.StructType.fromDDL(f"{MESSAGE_SCHEMA}, broker_date DATE")
        self.messages = BatchTable(f"{root}/messages", schema, ["broker_date"])
        self.topic = topic

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.messages.is_committed(spark, batch_id):
            return
        new = stream_source(batch, self.topic).withColumn("broker_date", utc_date(F.col("broker_time")))
        dates = [r[0] for r in new.select("broker_date").distinct().collect()]
        stored = self.messages.read(spark).where(F.col("broker_date").isin(dates)).select(*LOG_POSITION)
        self.messages.write(new.join(stored, LOG_POSITION, "left_anti"), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.messages.read(spark).select(*MESSAGE_COLUMNS)


def stream_source_run(spark, data_dir, topic: str = "iot-data"):
    """The topic as a stream, each log position once, into a checkpointed table."""
    root = scratch_path(spark, "stream_source")
    source = TopicMessages(root, topic)
    run_available(_stream(spark, data_dir, "sensor_messages"), f"{root}/checkpoints/source", source.process)
    return source.read(spark)


def incremental_ingest_run(spark, data_dir):
    root = scratch_path(spark, "incremental")
    return _ingest(spark, data_dir, root).clean(spark)


def stream_dedupe_run(spark, data_dir):
    root = scratch_path(spark, "stream_dedupe")
    clean = _ingest(spark, data_dir, root).clean(spark)
    return clean.select(*LOG_POSITION, *READING_COLUMNS, "broker_time")


def stream_late_readings_run(spark, data_dir):
    root = scratch_path(spark, "stream_late")
    return _ingest(spark, data_dir, root).late_readings(spark)


def stream_hourly_counts_run(spark, data_dir):
    root = scratch_path(spark, "stream_hourly")
    return _ingest(spark, data_dir, root).hourly_counts(spark)


# ---------------------------------------------------------------- scoring


class AlertStep:
    """Label each batch's new readings with stored models and store its alerts."""

    def __init__(self, root: str, model_root: str, cut: str | None):
        self.alerts = BatchTable(f"{root}/alerts", ALERT_SCHEMA)
        self.model_root = model_root
        self.cut = cut

    def __call__(self, fresh: DataFrame, batch_id: int) -> None:
        rows = fresh.select(*LOG_POSITION, *READING_COLUMNS)
        if self.cut is not None:
            rows = rows.where(F.col("event_time") >= F.lit(self.cut).cast("timestamp"))
        # The model table is read again for every batch, so new versions apply at once.
        labelled = detection.predict_with_models(rows, self.model_root)
        flagged = labelled.where(F.col("is_anomaly")).drop("is_anomaly")
        self.alerts.write(flagged.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)


class RefitStep:
    """Refit and label each batch on its own readings (nothing kept between batches)."""

    def __init__(self, root: str):
        self.alerts = BatchTable(f"{root}/alerts", ALERT_SCHEMA)

    def __call__(self, fresh: DataFrame, batch_id: int) -> None:
        labelled = detection.detect_anomalies(fresh)
        flagged = labelled.where(F.col("is_anomaly")).drop("is_anomaly")
        self.alerts.write(flagged.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)


class ModelUpdateStep:
    """Refit the devices seen in a batch on an even sample of all their readings so far.

    A device's sample is of all readings until it has more than a forest can use.
    """

    def __init__(self, root: str, model_root: str, size: int = detection.SENSOR_FOREST.sample_cap):
        self.model_root = model_root
        self.samples = DeviceSamples(f"{root}/samples", size)
        self.done = BatchTable(f"{model_root}/batches", T.StructType([T.StructField("batch_id", T.LongType())]))

    def __call__(self, fresh: DataFrame, batch_id: int) -> None:
        spark = fresh.sparkSession
        if self.done.is_committed(spark, batch_id):
            return
        # A better copy of a stored reading adds nothing to it.
        new = fresh.where(~F.col("replaces"))
        self.samples.add(new, batch_id)
        rows = materialize(self.samples.of(new).select(*LOG_POSITION, *READING_COLUMNS))
        if not rows.isEmpty():
            detection.fit_device_models(rows, self.model_root, stored=True).count()
        self.done.write(spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id")), batch_id)


def _first_models(spark, data_dir, model_root):
    """Fit and store models on the readings before the cut, for a stream to start with."""
    before = dedupe_readings(read_table(spark, data_dir, "sensor_messages"), before=DEFAULT_CUT)
    detection.fit_device_models(_train_part(before.select(*LOG_POSITION, *READING_COLUMNS)), model_root, stored=True)


def _scoring_run(spark, data_dir, name):
    root = scratch_path(spark, name)
    model_root = f"{root}/models"
    _first_models(spark, data_dir, model_root)
    step = AlertStep(root, model_root, DEFAULT_CUT)
    ingest = _ingest(spark, data_dir, root, [step])
    return ingest.of_stored_copies(step.alerts.read(spark))


def live_monitor_run(spark, data_dir, topic: str = "iot-data"):
    """The main program over the landed log: runs until it is drained, stops, and starts once more for what came since."""
    root = scratch_path(spark, "monitor")
    _first_models(spark, data_dir, f"{root}/models")
    monitor = LiveMonitor(root, f"{root}/models", topic, DEFAULT_CUT)
    for _ in range(2):
        monitor.run(_stream(spark, data_dir, "sensor_messages"), lambda query: query.processAllAvailable() or True, "0 seconds")
    return monitor.outcomes(spark)


def stream_score_run(spark, data_dir):
    return _scoring_run(spark, data_dir, "stream_score").drop("batch_id")


def alert_sink_run(spark, data_dir):
    return _scoring_run(spark, data_dir, "alert_sink")


def stream_detect_run(spark, data_dir):
    root = scratch_path(spark, "stream_detect")
    step = RefitStep(root)
    _ingest(spark, data_dir, root, [step])
    return step.alerts.read(spark)


def stream_model_update_run(spark, data_dir):
    root = scratch_path(spark, "stream_models")
    step = ModelUpdateStep(root, f"{root}/models")
    _ingest(spark, data_dir, root, [step])
    latest = model_table.latest_models(spark, f"{root}/models")
    return latest.select("device_id", "model_version", "n_train", "sample_size", "threshold")


# ---------------------------------------------------------------- vitals, unify, gateway


class VitalsIngest:
    """Tracker pulls: unkeyed rows to quarantine, keyed rows appended; current rows merged on read."""

    def __init__(self, root: str):
        schema = vitals_normalize_schema()
        self.rows = BatchTable(f"{root}/rows", schema)
        self.quarantine = BatchTable(f"{root}/quarantine", schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        normalized = vitals_normalize(batch).persist()
        if not self.quarantine.is_committed(spark, batch_id):
            self.quarantine.write(unkeyed(normalized), batch_id)
        if not self.rows.is_committed(spark, batch_id):
            # Reduce within the batch first; the merge on read finishes the upsert.
            self.rows.write(latest_per_key(keyed(normalized)), batch_id)
        normalized.unpersist()

    def current(self, spark: SparkSession) -> DataFrame:
        return latest_per_key(self.rows.read(spark)).select(*VITAL_COLUMNS)


def vitals_normalize_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("device_id", T.LongType()),
            T.StructField("measured_at", T.TimestampType()),
            T.StructField("heart_rate", T.DoubleType()),
            T.StructField("systolic", T.IntegerType()),
            T.StructField("diastolic", T.IntegerType()),
            T.StructField("temperature", T.DoubleType()),
            T.StructField("source_app", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    )


def _vitals(spark, data_dir, root) -> VitalsIngest:
    ingest = VitalsIngest(f"{root}/vitals")
    run_available(_stream(spark, data_dir, "vitals_feed"), f"{root}/checkpoints/vitals", ingest.process)
    return ingest


def stream_vitals_ingest_run(spark, data_dir):
    root = scratch_path(spark, "stream_vitals")
    return _vitals(spark, data_dir, root).current(spark)


def stream_unify_metrics_run(spark, data_dir):
    """Both feeds streamed, each with its own checkpoint; the long table derived from their stores."""
    root = scratch_path(spark, "stream_unify")
    sensor = _ingest(spark, data_dir, root)
    vitals = _vitals(spark, data_dir, root)
    catalog = read_table(spark, data_dir, "metric_catalog")
    return unify_metrics(sensor.clean(spark), vitals.current(spark), catalog)


FORWARD_SCHEMA = T.StructType(
    [
        T.StructField("packet_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("payload_sha", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]
)
PACKET_SCHEMA = T.StructType(
    [
        T.StructField("packet_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("qos", T.IntegerType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)


class MqttBridge:
    """Gateway packets to keyed reading messages; redeliveries and bad payloads are not forwarded."""

    def __init__(self, root: str, topic: str = "iot-data"):
        self.sink = BatchTable(f"{root}/sink", FORWARD_SCHEMA, ["event_date"])
        self.quarantine = BatchTable(f"{root}/quarantine", PACKET_SCHEMA)
        self.topic = topic

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = decoded_packets(batch).persist()
        ok = usable(F.col("device_id"), F.col("event_time"), *[F.col(m) for m in METRICS])
        if not self.quarantine.is_committed(spark, batch_id):
            self.quarantine.write(decoded.where(~ok), batch_id)
        if not self.sink.is_committed(spark, batch_id):
            first = F.min(F.struct("received_at", "packet_id")).alias("_first")
            winners = decoded.where(ok).groupBy(F.sha2("payload", 256).alias("payload_sha")).agg(
                first, *[F.first(c).alias(c) for c in ["device_id", "event_time", *METRICS]]
            ).select(
                F.col("_first.packet_id").alias("packet_id"),
                F.col("_first.received_at").alias("received_at"),
                "device_id", "event_time", *METRICS, "payload_sha",
                utc_date(F.col("event_time")).alias("event_date"),
            )
            dates = [r[0] for r in winners.select("event_date").distinct().collect()]
            if dates:
                sent = self.sink.read(spark, exclude_batch=batch_id).where(F.col("event_date").isin(dates))
                winners = winners.join(sent.select("payload_sha", "event_date"), ["payload_sha", "event_date"], "left_anti")
            self.sink.write(bridge_messages(winners, self.topic, keep=("payload_sha", "event_date")), batch_id)
        decoded.unpersist()


def mqtt_stream_bridge_run(spark, data_dir, topic: str = "iot-data"):
    root = scratch_path(spark, "mqtt_bridge")
    bridge = MqttBridge(root, topic)
    run_available(_stream(spark, data_dir, "mqtt_packets"), f"{root}/checkpoints/mqtt", bridge.process)
    return bridge.sink.read(spark).select("packet_id", "topic", "msg_key", "value")


__all__ = [n for n in dir() if n.endswith("_run")]
