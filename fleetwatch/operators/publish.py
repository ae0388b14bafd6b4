"""Publishing readings as keyed messages to a topic or a message sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.readings import METRICS, encode_key, encode_value

MESSAGE_COLUMNS = ["topic", "msg_key", "value"]


def keyed_messages(readings: DataFrame, topic: str) -> DataFrame:
    """(topic, msg_key, value) per reading, with the event time that orders a key's messages."""
    return readings.select(
        F.lit(topic).alias("topic"),
        encode_key(F.col("device_id")).alias("msg_key"),
        encode_value(F.col("device_id"), F.col("event_time"), *[(m, F.col(m)) for m in METRICS]).alias("value"),
        F.col("event_time").alias("_event_time"),
    )


def publish(
    readings: DataFrame,
    topic: str,
    fmt: str = "parquet",
    path: str | None = None,
    partitions: int | None = None,
    options: dict | None = None,
) -> None:
    """Publish one message per reading, keyed by device, in event-time order per key.

    Any file format writes one file per sink partition under ``path``.  Messages are dealt by ranges of key
    and event time, so a device with very many readings is written by several tasks, each holding a stretch
    of its time in order.  ``fmt='kafka'`` writes to a broker (``options`` carry ``kafka.bootstrap.servers``),
    which itself puts all messages of a key into one partition; there one task writes them, to keep their order.
    """
    spark = readings.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    messages, order = keyed_messages(readings, topic), ["msg_key", "_event_time", "value"]
    laid_out = messages.repartition(n, "msg_key") if fmt == "kafka" else messages.repartitionByRange(n, *order)
    laid_out = laid_out.sortWithinPartitions(*order)
    if fmt == "kafka":
        laid_out.select("topic", F.col("msg_key").alias("key"), "value").write.format("kafka").options(
            **(options or {})
        ).save()
        return
    if path is None:
        raise ValueError("a file sink needs a path")
    laid_out.select(*MESSAGE_COLUMNS).write.mode("errorifexists").format(fmt).options(**(options or {})).save(path)
