"""A trainer that goes on where its last run stopped.

Each run reads the log from the offsets that the run before committed, trains on all of it and stores its
models.  The offsets are stored beside the models and become valid by the same commit, so no message serves
two runs or none: a run that fails leaves neither, and the next one reads the same messages again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import materialize
from fleetwatch.operators import models as model_table
from fleetwatch.operators.readings import dedupe_readings
from fleetwatch.plans import detection

OFFSETS_SCHEMA = "topic STRING, kafka_partition INT, next_offset BIGINT, run_at TIMESTAMP"
REPORT_SCHEMA = "run_at TIMESTAMP, device_id INT, n_rows BIGINT, n_train BIGINT, n_test BIGINT"


def next_offsets(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """(kafka_partition, start): where the next run starts in each log partition read before."""
    committed = model_table.read_beside(spark, root, "offsets", OFFSETS_SCHEMA).where(F.col("topic") == F.lit(topic))
    return committed.groupBy("kafka_partition").agg(F.max_by("next_offset", "model_version").alias("start"))


def unread_messages(messages: DataFrame, starts: DataFrame, run_at: str) -> tuple[DataFrame, DataFrame]:
    """(messages, their (kafka_partition, next_offset)): from ``starts`` to the first message at or after ``run_at``.

    A partition without a start is read from its smallest offset.
    """
    # One row per log partition.
    pending = messages.join(F.broadcast(starts), "kafka_partition", "left").where("start is null or log_offset >= start").drop("start")
    later = F.when(F.col("broker_time") >= F.lit(run_at).cast("timestamp"), F.col("log_offset"))
    ends = materialize(pending.groupBy("kafka_partition").agg(F.coalesce(F.min(later), F.max("log_offset") + 1).alias("next_offset")), "offsets")
    return pending.join(F.broadcast(ends), "kafka_partition").where("log_offset < next_offset").drop("next_offset"), ends


def train_next(messages: DataFrame, root: str, run_at: str, topic: str = "iot-data") -> None:
    """One run of the trainer over the topic's new messages up to ``run_at`` (UTC, ISO 8601); models and offsets go to ``root``.

    Devices without new readings keep their models.
    """
    spark, when = messages.sparkSession, F.lit(run_at).cast("timestamp").alias("run_at")
    unread, ends = unread_messages(messages.where(F.col("topic") == F.lit(topic)), next_offsets(spark, root, topic), run_at)
    split = materialize(detection.split_readings(dedupe_readings(unread)), "split")
    sizes = split.groupBy("device_id").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("part") == "train").alias("n_train"), F.count_if(F.col("part") == "test").alias("n_test")
    )
    beside = {
        "offsets": ends.select(F.lit(topic).alias("topic"), "kafka_partition", "next_offset", when),
        "reports": sizes.select(when, "device_id", "n_rows", "n_train", "n_test"),
    }
    detection.fit_device_models(split.where("part = 'train'").drop("part"), root, stored=True, beside=beside)


def training_runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished run and device with new readings: sizes, the run's model version and the device's threshold."""
    reports = model_table.read_beside(spark, root, "reports", REPORT_SCHEMA)
    models = model_table.read_models(spark, root)
    if models is None:
        return reports.withColumn("threshold", F.lit(None).cast("double"))
    return reports.join(models.select("device_id", "model_version", "threshold"), ["device_id", "model_version"], "left").select(
        "run_at", "device_id", "n_rows", "n_train", "n_test", "model_version", "threshold"
    )
