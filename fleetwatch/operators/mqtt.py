"""MQTT gateway packets: topic routing and conversion to clean readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.readings import METRICS, encode_key, encode_value, usable
from fleetwatch.operators.readings import with_decoded

#: ``iot/device/+``: three levels, the last any text without a slash (may be empty).
DEVICE_TOPIC = r"^iot/device/[^/]*$"
PACKET_COLUMNS = ["packet_id", "topic", "client_id", "qos", "payload", "received_at"]
INGESTED_COLUMNS = ["packet_id", "received_at", "device_id", "event_time", *METRICS]


def topic_filter(packets: DataFrame, pattern: str = DEVICE_TOPIC) -> DataFrame:
    """Whole packets whose topic matches the device-topic pattern (case-sensitive)."""
    return packets.where(F.col("topic").rlike(pattern))


def decoded_packets(packets: DataFrame) -> DataFrame:
    """Device-topic packets with the reading fields decoded from their payload."""
    return with_decoded(topic_filter(packets), "payload")


def payload_quarantine(packets: DataFrame) -> DataFrame:
    """Device-topic packets whose payload cannot become a usable reading."""
    d = decoded_packets(packets)
    ok = usable(F.col("device_id"), F.col("event_time"), *[F.col(m) for m in METRICS])
    return d.where(~ok).select(*PACKET_COLUMNS)


def mqtt_ingest(packets: DataFrame) -> DataFrame:
    """Clean readings from the gateway: one per distinct payload, earliest packet kept.

    QoS-1 redeliveries repeat the payload bytes, so packets are grouped by a
    SHA-256 of the payload and the earliest (received_at, packet_id) wins.
    """
    d = decoded_packets(packets)
    ok = usable(F.col("device_id"), F.col("event_time"), *[F.col(m) for m in METRICS])
    first = F.min(F.struct("received_at", "packet_id")).alias("_first")
    picked = d.where(ok).groupBy(F.sha2(F.col("payload"), 256).alias("_payload")).agg(
        first, *[F.first(c).alias(c) for c in ["device_id", "event_time", *METRICS]]
    )
    return picked.select(
        F.col("_first.packet_id").alias("packet_id"),
        F.col("_first.received_at").alias("received_at"),
        "device_id",
        "event_time",
        *METRICS,
    )


def bridge_messages(readings: DataFrame, topic: str = "iot-data", keep: tuple[str, ...] = ()) -> DataFrame:
    """Gateway readings as keyed messages for the reading topic, with the columns to ``keep`` behind."""
    return readings.select(
        "packet_id",
        F.lit(topic).alias("topic"),
        encode_key(F.col("device_id")).alias("msg_key"),
        encode_value(F.col("device_id"), F.col("event_time"), *[(m, F.col(m)) for m in METRICS]).alias(
            "value"
        ),
        *keep,
    )
