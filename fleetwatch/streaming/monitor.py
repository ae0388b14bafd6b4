"""The main program: subscribe to the reading topic and detect until stopped.

Every message of the topic is accounted for.  What became of one may change later: when a better copy
arrives, the reading stored before becomes a retry.  So batches only add rows (what was seen, what was
kept, how it was labelled), and the outcome of each message is worked out when it is read.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetwatch.operators.readings import LOG_POSITION, READING_COLUMNS
from fleetwatch.plans import detection
from fleetwatch.streaming.ingest import SensorIngest, run_continuously
from fleetwatch.streaming.tables import BatchTable

POSITION = "topic STRING, kafka_partition INT, log_offset BIGINT"
SEEN_SCHEMA = f"{POSITION}, device_id INT, event_time TIMESTAMP, usable BOOLEAN"
LABEL_SCHEMA = f"{POSITION}, is_anomaly BOOLEAN"
ALERT_SCHEMA = f"{POSITION}, device_id INT, event_time TIMESTAMP, temperature DOUBLE, humidity DOUBLE, pressure DOUBLE"


class LiveMonitor:
    """Stores readings, alerts and quarantine of one topic under ``root``, labelled with the stored models.

    Readings before ``cut`` (UTC, ISO 8601) are stored but not labelled.
    """

    def __init__(self, root: str, model_root: str, topic: str = "iot-data", cut: str | None = None):
        self.root, self.model_root, self.topic, self.cut = root, model_root, topic, cut
        self.ingest = SensorIngest(f"{root}/ingest", steps=(self.label,), accounts=(self.account,))
        self.seen = BatchTable(f"{root}/seen", T.StructType.fromDDL(SEEN_SCHEMA))
        self.labels = BatchTable(f"{root}/labels", T.StructType.fromDDL(LABEL_SCHEMA))
        self.alerts = BatchTable(f"{root}/alerts", T.StructType.fromDDL(ALERT_SCHEMA))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.ingest.process(batch.where(F.col("topic") == F.lit(self.topic)), batch_id)

    def account(self, parsed: DataFrame, batch_id: int) -> None:
        if not self.seen.is_committed(parsed.sparkSession, batch_id):
            self.seen.write(parsed.withColumn("usable", F.col("reason").isNull()), batch_id)

    def label(self, fresh: DataFrame, batch_id: int) -> None:
        rows = fresh.select(*LOG_POSITION, *READING_COLUMNS)
        if self.cut is not None:
            rows = rows.where(F.col("event_time") >= F.lit(self.cut).cast("timestamp"))
        labelled = detection.predict_with_models(rows, self.model_root).persist()
        self.labels.write(labelled, batch_id)
        self.alerts.write(labelled.where("is_anomaly"), batch_id)
        labelled.unpersist()

    def run(self, stream: DataFrame, until: Callable[[StreamingQuery], bool], interval: str = "1 minute", poll_seconds: float = 1.0) -> None:
        """Take in messages as they arrive, until ``until`` says to stop; started again, go on from there.

        A batch under way is finished first. Should it be cut off nevertheless, the next start repeats it,
        and its rows replace those of the first attempt.
        """
        query = run_continuously(stream, f"{self.root}/checkpoint", self.process, interval)
        while not query.awaitTermination(poll_seconds):
            if until(query):
                while query.isActive and query.status["isTriggerActive"]:
                    time.sleep(0.05)
                query.stop()

    def alerts_now(self, spark: SparkSession) -> DataFrame:
        """Alerts of the readings that are kept."""
        return self.ingest.of_stored_copies(self.alerts.read(spark))

    def outcomes(self, spark: SparkSession) -> DataFrame:
        """One row per message: quarantined, stored, or a retry of a stored one; and the label of stored readings."""
        seen = self.seen.read(spark).dropDuplicates(LOG_POSITION)
        kept = self.ingest.kept_positions(spark).withColumn("kept", F.lit(True))
        labels = self.labels.read(spark).dropDuplicates(LOG_POSITION)
        met = seen.join(kept, LOG_POSITION, "left").join(labels, LOG_POSITION, "left")
        outcome = F.when(~F.col("usable"), "quarantined").when(F.col("kept"), "stored").otherwise("retry")
        return met.select(
            *LOG_POSITION, "device_id", "event_time", outcome.alias("outcome"), F.when(F.col("kept"), F.col("is_anomaly")).alias("is_anomaly")
        )
