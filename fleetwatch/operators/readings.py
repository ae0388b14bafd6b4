"""Sensor messages to clean readings.

``decode_readings`` types every retained message, ``quarantine_bad_messages``
sets aside the unusable ones with a reason, and ``dedupe_readings`` keeps one
row per distinct message value (producer retries re-send identical bytes;
landing replays copy whole records).  Clean readings feed every model and
report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.readings import (
    METRICS,
    decode_fields,
    parse_value,
    encode_key,
    encode_value,
    finite,
    usable,
)

LOG_POSITION = ["topic", "kafka_partition", "log_offset"]
READING_COLUMNS = ["device_id", "event_time", *METRICS]
CLEAN_COLUMNS = [*LOG_POSITION, "broker_time", *READING_COLUMNS]


def distinct_positions(messages: DataFrame) -> DataFrame:
    """One row per log position; whole-row copies (landing replays) count once."""
    return messages.dropDuplicates(LOG_POSITION)


def with_decoded(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded reading fields plus ``is_object``/``wrong_type``/``is_corrupt``.

    The JSON is parsed once per message, however many fields and checks read
    the result: the parse is produced by a one-element ``explode``, and
    Catalyst does not push filters on a generator's output below it (it
    would otherwise substitute the whole decoding into every predicate and
    parse the text once per reference).
    """
    text, typed = parse_value(F.col(value_col))
    once = F.explode(F.array(F.struct(text.alias("_text"), typed.alias("_typed")))).alias("_p")
    parsed = messages.select("*", once).select(*messages.columns, "_p._text", "_p._typed")
    exprs = decode_fields(F.col(value_col), F.col("_text"), F.col("_typed"))
    decoded = parsed.select(*messages.columns, *[c.alias(n) for n, c in exprs.items()])
    # Likewise, filters on the fields would repeat their expressions, and the generated code would be
    # too large for the JVM to compile.
    fields = F.explode(F.array(F.struct(*exprs))).alias("_d")
    return decoded.select(*messages.columns, fields).select(*messages.columns, "_d.*")


def decode_readings(messages: DataFrame) -> DataFrame:
    """Every distinct retained message as typed reading fields and a corrupt flag."""
    # Copies decode alike, so they are removed after the message text is no longer needed.
    return distinct_positions(with_decoded(messages).select(*LOG_POSITION, "broker_time", *READING_COLUMNS, "is_corrupt"))


def event_times(messages: DataFrame) -> DataFrame:
    """Each distinct message's epoch seconds (``timestamp``) and the event time made from them.

    Seconds outside the years 1 to 9999 give a null event time rather than a
    failed or wrapped conversion.
    """
    decoded = with_decoded(messages)
    return distinct_positions(decoded.select(*LOG_POSITION, "device_id", F.col("epoch_seconds").alias("timestamp"), "event_time"))


def project_features(readings: DataFrame, key: str = "device_id", features=METRICS) -> DataFrame:
    """The key and the metric columns of each reading, the input of a per-device model."""
    return readings.select(key, *features)


def quarantine_reason(value_col: str = "value"):
    """First reason a decoded message cannot become a usable reading, else null."""
    v = F.col(value_col)
    missing_metric = F.lit(False)
    not_finite = F.lit(False)
    for m in METRICS:
        missing_metric = missing_metric | F.col(m).isNull()
        not_finite = not_finite | ~finite(F.col(m))
    return (
        F.when(v.isNull() | (F.length(v) == 0), "no_value")
        .when(~F.col("is_object"), "not_object")
        .when(F.col("wrong_type"), "wrong_type")
        .when(F.col("device_id").isNull(), "no_device")
        .when(F.col("event_time").isNull(), "no_time")
        .when(missing_metric, "missing_metric")
        .when(not_finite, "not_finite")
    )


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot become usable readings, value kept byte for byte."""
    bad = with_decoded(messages).withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
    return distinct_positions(bad.select(*LOG_POSITION, "value", "broker_time", "reason"))


def quarantine_of_devices(messages: DataFrame) -> DataFrame:
    """The quarantined messages with the ``device_id`` (bigint) they belong to.

    That is the decoded one, or else the number in the message key; null for messages of no device.
    """
    key = F.col("msg_key").cast("string")
    keyed = F.when(key.rlike("^[0-9]+$"), key.try_cast("bigint"))
    bad = with_decoded(messages).withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
    return distinct_positions(
        bad.select(*LOG_POSITION, "value", "broker_time", "reason", F.coalesce(F.col("device_id").cast("bigint"), keyed).alias("device_id"))
    )


def usable_readings(messages: DataFrame) -> DataFrame:
    """Decoded messages with a device, a time and three finite metrics.

    Copies are not removed here; ``value`` is kept for deduplication.
    """
    decoded = with_decoded(messages)
    cond = usable(F.col("device_id"), F.col("event_time"), *[F.col(m) for m in METRICS])
    return decoded.where(cond).select(*LOG_POSITION, "broker_time", "value", *READING_COLUMNS)


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Every message decoded, with the ``reason`` it is unusable, or null.

    Store this once to take both the quarantine and the clean readings from it. Of usable messages
    only the hash of the value is kept.
    """
    parsed = with_decoded(messages).withColumn("reason", quarantine_reason())
    return parsed.select(
        *LOG_POSITION, "broker_time", *READING_COLUMNS, "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        F.when(F.col("reason").isNull(), F.sha2(F.col("value"), 256)).alias("value_sha"),
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    """The unusable ones of ``parsed_messages``, as ``quarantine_bad_messages`` gives them."""
    bad = parsed.where(F.col("reason").isNotNull())
    return distinct_positions(bad.select(*LOG_POSITION, "value", "broker_time", "reason"))


def clean_of(parsed: DataFrame) -> DataFrame:
    """The clean readings of ``parsed_messages``, as ``dedupe_readings`` gives them."""
    return dedupe_messages(parsed.where(F.col("reason").isNull()), F.col("value_sha")).select(*CLEAN_COLUMNS)


def dedupe_messages(usable: DataFrame, value_sha: Column | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Keep one message per distinct value: earliest broker time, then smallest log position.

    Decoded fields are a function of the value, so the aggregation groups on a
    SHA-256 of the bytes (a fixed 32-byte key instead of the whole message) and
    carries only the winning position.  Partial aggregation collapses copies
    before the shuffle; no device-keyed exchange is involved, so a hot device
    does not skew it.  Struct ordering compares strings by bytes.  Columns to
    ``carry`` must follow from the value, too.
    """
    first = F.min(F.struct("broker_time", *LOG_POSITION)).alias("first")
    value_sha = F.sha2(F.col("value"), 256) if value_sha is None else value_sha
    picked = usable.groupBy(value_sha.alias("value_sha")).agg(
        first, *[F.first(c).alias(c) for c in (*READING_COLUMNS, *carry)]
    )
    return picked.select(
        *[F.col(f"first.{c}").alias(c) for c in LOG_POSITION],
        F.col("first.broker_time").alias("broker_time"),
        *READING_COLUMNS,
        *carry,
    )


def dedupe_readings(messages: DataFrame, before: str | None = None) -> DataFrame:
    """Clean readings: usable decoded messages, one per distinct value.

    With ``before`` (UTC, ISO 8601), only those measured earlier. Copies share their event time, so the others
    are left out before messages are grouped.
    """
    usable = usable_readings(messages)
    if before is not None:
        usable = usable.where(F.col("event_time") < F.lit(before).cast("timestamp"))
    return dedupe_messages(usable).select(*CLEAN_COLUMNS)


def assemble_features(messages: DataFrame) -> DataFrame:
    """Feature vector [temperature, humidity, pressure] with a usability flag.

    Nulls and NaN stay in place; ``usable`` says whether the row may enter a
    model.  Use ``pyspark.ml.functions.array_to_vector`` for MLlib.
    """
    decoded = decode_readings(messages)
    metric_cols = [F.col(m) for m in METRICS]
    ok = F.col("device_id").isNotNull()
    for m in metric_cols:
        ok = ok & finite(m)
    return decoded.select(
        *LOG_POSITION,
        "device_id",
        "event_time",
        F.array(*[m.cast("double") for m in metric_cols]).alias("features"),
        ok.alias("usable"),
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Clean readings as keyed UTF-8 JSON messages that decode to the same reading."""
    return readings.select(
        *LOG_POSITION,
        encode_key(F.col("device_id")).alias("msg_key"),
        encode_value(
            F.col("device_id"), F.col("event_time"), *[(m, F.col(m)) for m in METRICS]
        ).alias("value"),
    )


def training_cap(readings: DataFrame, n: int = 10000) -> DataFrame:
    """The first ``n`` readings across all devices by event time, then log position.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own n
    best rows, so only ``n`` rows per task reach the final merge.
    """
    order = [F.col("event_time"), *[F.col(c) for c in LOG_POSITION]]
    return readings.orderBy(*order).limit(n)
