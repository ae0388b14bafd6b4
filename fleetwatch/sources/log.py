"""The retained message log as a bounded table or as a stream.

A Kafka topic is read with ``format("kafka")`` when the connector is on the
classpath; landed copies of the log (Parquet files with the same columns:
topic, kafka_partition, log_offset, msg_key, value, broker_time) are read with
the file source, which is what these helpers take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.operators.readings import LOG_POSITION
from fleetwatch.operators.reports import latest_commits

MESSAGE_COLUMNS = [*LOG_POSITION, "msg_key", "value", "broker_time"]
MESSAGE_SCHEMA = (
    "topic STRING, kafka_partition INT, log_offset BIGINT, msg_key BINARY, value BINARY, "
    "broker_time TIMESTAMP"
)


def replay_source(
    messages: DataFrame,
    commits: DataFrame,
    group: str = "trainer",
    topic: str = "iot-data",
    mode: str = "committed",
) -> DataFrame:
    """The topic's retained messages from a consumer group's committed offsets (or the earliest).

    Per partition, the start is the offset of the group's latest commit there
    (``mode='committed'``) or the smallest retained offset; whole-row copies
    count once.  The bound is a join with a per-partition table (a few rows
    per topic), so the scan itself is filtered by topic only.
    """
    if mode not in ("committed", "earliest"):
        raise ValueError("mode must be 'committed' or 'earliest'")
    on_topic = messages.where(F.col("topic") == F.lit(topic)).select(*MESSAGE_COLUMNS)
    if mode == "earliest":
        return on_topic.dropDuplicates(LOG_POSITION)
    starts = (
        latest_commits(commits.where((F.col("group_id") == group) & (F.col("topic") == topic)))
        .select("kafka_partition", F.col("committed_offset").alias("_start"))
    )
    bounded = on_topic.join(F.broadcast(starts), "kafka_partition", "left")
    return bounded.where(
        F.col("_start").isNull() | (F.col("log_offset") >= F.col("_start"))
    ).select(*MESSAGE_COLUMNS).dropDuplicates(LOG_POSITION)


def consumed_offsets(replayed: DataFrame, group: str, topic: str, unused: DataFrame | None = None) -> DataFrame:
    """The commit a consumer makes after reading ``replayed``: next offset per partition.

    With ``unused`` messages, a partition is committed up to its first one, so the next run starts there.
    """
    ends = replayed.groupBy("kafka_partition").agg((F.max("log_offset") + 1).alias("committed_offset"))
    if unused is not None:
        left = unused.groupBy("kafka_partition").agg(F.min("log_offset").alias("_left"))
        ends = ends.join(left, "kafka_partition", "left").withColumn("committed_offset", F.coalesce("_left", "committed_offset"))
    return ends.select(
        F.lit(group).alias("group_id"),
        F.lit(topic).alias("topic"),
        "kafka_partition",
        "committed_offset",
        F.current_timestamp().alias("committed_at"),
    )


def stream_messages(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream over landed log files (Parquet with the message columns)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_messages(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """A stream over a Kafka topic, renamed to the message columns (needs the Kafka connector)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("log_offset"),
        F.col("key").alias("msg_key"),
        "value",
        F.col("timestamp").alias("broker_time"),
    )


def stream_source(messages: DataFrame, topic: str = "iot-data") -> DataFrame:
    """Messages of one topic (exact match), one per log position.

    On a stream this keeps each position in the deduplication state, so a
    landing replay is dropped however late it arrives.
    """
    return messages.where(F.col("topic") == F.lit(topic)).select(*MESSAGE_COLUMNS).dropDuplicates(
        LOG_POSITION
    )
