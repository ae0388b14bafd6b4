"""Decoding and encoding of sensor reading messages.

A message value is UTF-8 JSON with the fields ``device_id`` (32-bit integer),
``timestamp`` (whole epoch seconds), ``temperature``, ``humidity`` and
``pressure`` (JSON numbers; the bare token NaN is allowed).  Everything here is
a native Spark expression, so decoding stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("temperature", "humidity", "pressure")
READING_FIELDS = ("device_id", "timestamp") + METRICS

_BAD = "__unparsed_record__"
# The message is parsed inside an object that ends with a field of its own: the
# end is reached only if the message is one whole JSON value.
TYPED_SCHEMA = (
    "message STRUCT<device_id: INT, timestamp: BIGINT, temperature: DOUBLE, humidity: DOUBLE, pressure: DOUBLE>, "
    f"end__ INT, {_BAD} STRING"
)
# An object followed by further fields would close that wrapping field and pass. As elements of an array such text fails.
LISTED_SCHEMA = f"message ARRAY<STRING>, end__ INT, {_BAD} STRING"
_OPTS = {"columnNameOfCorruptRecord": _BAD, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def _quoted(text: Column, field: str) -> Column:
    return text.rlike(f'"{field}"\\s*:\\s*"')


def parse_value(value: Column) -> tuple[Column, Column]:
    """(text, typed struct) of a message value: the JSON parse against the reading schema.

    Select these as columns of their own before ``decode_fields``: Spark then
    parses each message once instead of once per field that reads it.
    """
    text = value.cast("string")
    typed = F.from_json(F.concat(F.lit('{"message":'), text, F.lit(',"end__":1}')), TYPED_SCHEMA, _OPTS)
    listed = F.from_json(F.concat(F.lit('{"message":['), text, F.lit('],"end__":1}')), LISTED_SCHEMA, _OPTS)
    # Only a comma after a closing brace can add fields, so few messages are parsed a second time.
    one_value = ~text.rlike(r"\}\s*,") | F.coalesce((F.size(listed["message"]) == 1) & (listed["end__"] == 1), F.lit(False))
    return text, F.when(one_value, typed)


def parse_whole(text: Column, kind: str) -> Column:
    """``text`` parsed as one JSON value of the SQL type ``kind``; null if it is another kind of value or more than one."""
    alone = F.from_json(F.concat(F.lit('{"message":'), text, F.lit(',"end__":1}')), f"message {kind}, end__ INT, {_BAD} STRING", _OPTS)
    listed = F.from_json(F.concat(F.lit('{"message":['), text, F.lit('],"end__":1}')), LISTED_SCHEMA, _OPTS)
    return F.when((alone["end__"] == 1) & (listed["end__"] == 1) & (F.size(listed["message"]) == 1), alone["message"])


def decode_fields(value: Column, text: Column, typed: Column) -> dict[str, Column]:
    """Expressions for the decoded fields, given the value, its text and its parsed struct.

    Returns columns ``device_id``, ``epoch_seconds`` (the message's own
    ``timestamp``), ``event_time``, the metrics, ``is_object``
    (the text is a JSON object), ``wrong_type`` (a known field holds a value
    of another kind) and ``is_corrupt``.
    """
    empty = value.isNull() | (F.length(value) == 0)
    is_object = ~empty & F.coalesce(typed["message"].isNotNull() & (typed["end__"] == 1), F.lit(False))
    typed_failed = typed[_BAD].isNotNull()
    typed = typed["message"]

    metrics = {}
    quoted_special = F.lit(False)
    for m in METRICS:
        raw = typed[m]
        # Spark accepts "NaN"/"Infinity" written as strings; a quoted number
        # is the wrong kind of value, so such fields are treated as text.
        special = F.isnan(raw) | raw.isin(float("inf"), float("-inf"))
        is_quoted = F.when(special, _quoted(text, m)).otherwise(F.lit(False))
        quoted_special = quoted_special | is_quoted
        metrics[m] = F.when(is_object & ~is_quoted, raw)

    ts = typed["timestamp"]
    in_range = ts.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    event_time = F.when(is_object & in_range, F.timestamp_seconds(ts))
    wrong_type = is_object & (typed_failed | quoted_special)
    return {
        "device_id": F.when(is_object, typed["device_id"]),
        "epoch_seconds": F.when(is_object, ts),
        "event_time": event_time,
        **metrics,
        "is_object": is_object,
        "wrong_type": wrong_type,
        "is_corrupt": ~empty & (~is_object | wrong_type),
    }


def finite(c: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return c.isNotNull() & ~F.isnan(c) & ~c.isin(float("inf"), float("-inf"))


def usable(device_id: Column, event_time: Column, *metrics: Column) -> Column:
    """A decoded reading can enter a model: key, time and all metrics finite."""
    cond = device_id.isNotNull() & event_time.isNotNull()
    for m in metrics:
        cond = cond & finite(m)
    return cond


def encode_value(device_id: Column, event_time: Column, *metrics: tuple[str, Column]) -> Column:
    """UTF-8 JSON message bytes for one reading; nulls are written as null.

    Doubles are written by Spark's JSON writer with their shortest exact
    representation, so decoding gives the same value back.
    """
    fields = [device_id.alias("device_id"), F.unix_seconds(event_time).alias("timestamp")]
    fields += [c.alias(name) for name, c in metrics]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def encode_key(device_id: Column) -> Column:
    """Message key: the device id in decimal, UTF-8."""
    return device_id.cast("string").cast("binary")
