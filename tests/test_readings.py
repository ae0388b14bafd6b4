import math
import re

import pytest
from pyspark.sql import functions as F

from fleetwatch.operators.readings import (
    LOG_POSITION,
    decode_readings,
    dedupe_readings,
    encode_readings,
    event_times,
    project_features,
    quarantine_bad_messages,
    training_cap,
    usable_readings,
    with_decoded,
)
from fleetwatch.sources.tables import read_table
from reference_decoder import decode

# Made-up message values for the test, including deliberately broken ones.
ODD_VALUES = [
    b'{"device_id": 7, "timestamp": 1704067200, "temperature": 21.5, "humidity": 40, "pressure": 1000.25}',
    b'{"device_id":7,"timestamp":1704067200,"temperature":NaN,"humidity":40.0,"pressure":1000.0}',
    b'{"device_id": "7", "timestamp": 1704067200, "temperature": 1.0, "humidity": 2.0, "pressure": 3.0}',
    b'{"device_id": 7, "timestamp": 1704067200.5, "temperature": 1.0, "humidity": 2.0, "pressure": 3.0}',
    b'{"device_id": 4294967296, "timestamp": 1704067200, "temperature": 1.0, "humidity": 2.0, "pressure": 3.0}',
    b'{"device_id": 7, "timestamp": 1704067200000, "temperature": 1.0, "humidity": 2.0, "pressure": 3.0}',
    b'{"device_id": 7, "timestamp": 1704067200, "temperature": "21.5", "humidity": 2.0, "pressure": 3.0}',
    b'{"device_id": 7, "timestamp": 1704067200, "temperature": "NaN", "humidity": 2.0, "pressure": 3.0}',
    b'{"device_id": 7, "timestamp": 1704067200, "temperature": null, "humidity": 2.0}',
    b'{"device_id": 7, "status": "alive"}',
    b'{"device_id": 7, "timestamp": 17040',
    b'[{"device_id": 7}]',
    b"42",
    # Made up for the test: nearly JSON, but not one JSON object.
    b"{'device_id': 7, 'timestamp': 1704067200, 'temperature': 1.0, 'humidity': 2.0, 'pressure': 3.0}",
    b'{"device_id": 7, "timestamp": 1704067200, "temperature": 1.0, "humidity": 2.0, "pressure": 3.0} trailing',
    b'{"device_id": 7, "timestamp": 1704067200, "temperature": 1.0}{"humidity": 2.0, "pressure": 3.0}',
    b'{"device_id": 7, "timestamp": 1704067200, "temperature": 1.0, "humidity": 2.0, "pressure": 3.0}}',
    b'{"device_id": 7, "timestamp": 1704067200, "temperature": 1.0, "humidity": 2.0, "pressure": 3.0},"x":1',
    b'{"device_id": 7, "timestamp": 1704067200, "temperature": 1.0, "humidity": 2.0, "pressure": 3.0} , "x": {"y": 1}',
    b'{"device_id": 7, "timestamp": 1704067200, "temperature": 1.0, "humidity": 2.0, "pressure": 3.0},"end__":1}',
    b'{"device_id": 7, "timestamp": 1704067200, "temperature": 1.0, "humidity": 2.0, "pressure": 3.0}],"x":[1',
    b'{"device_id": 7, "timestamp": 1704067200, "temperature": 1.0, "humidity": 2.0, "pressure": 3.0},{}',
    # Whole objects with a comma after an inner brace.
    b'{"device_id": 7, "diag": {"a": [1, {"b": "},"}]}, "timestamp": 1704067200, "temperature": 1.0, "humidity": 2.0, "pressure": 3.0}',
    b'{"device_id": "7", "diag": {}, "timestamp": 1704067200, "temperature": 1.0, "humidity": 2.0, "pressure": 3.0}',
    b"",
    None,
    '{"device_id": 9, "timestamp": 1704067200, "site": "Zürich", "temperature": 1, "humidity": 2, "pressure": 3}'.encode(),
]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def _check_against_reference(df):
    rows = with_decoded(df).select(
        "value", "device_id", F.unix_seconds("event_time").alias("ts"), "temperature", "humidity", "pressure", "is_corrupt"
    ).collect()
    mismatches = []
    for r in rows:
        want, corrupt = decode(r.value)
        got = {k: r[k] for k in want}
        if not all(_same(got[k], want[k]) for k in want) or r.is_corrupt != corrupt:
            mismatches.append((r.value, got, want, r.is_corrupt, corrupt))
    assert not mismatches, mismatches[:5]
    return len(rows)


def test_decode_matches_reference_on_odd_values(spark):
    df = spark.createDataFrame([(v,) for v in ODD_VALUES], "value binary")
    assert _check_against_reference(df) == len(ODD_VALUES)


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_decode_matches_reference_on_tables(spark, data_root, which):
    df = read_table(spark, f"{data_root}/{which}", "sensor_messages")
    assert _check_against_reference(df) > 0


def test_decode_one_row_per_position(spark, odd_dir):
    messages = read_table(spark, odd_dir, "sensor_messages")
    decoded = decode_readings(messages)
    assert decoded.count() == messages.select(*LOG_POSITION).distinct().count()


def test_quarantine_and_clean_partition_positions(spark, odd_dir):
    messages = read_table(spark, odd_dir, "sensor_messages")
    q = quarantine_bad_messages(messages)
    decoded = decode_readings(messages)
    usable = decoded.where(
        F.col("device_id").isNotNull() & F.col("event_time").isNotNull()
        & ~F.isnan("temperature") & ~F.isnan("humidity") & ~F.isnan("pressure")
        & F.col("temperature").isNotNull() & F.col("humidity").isNotNull() & F.col("pressure").isNotNull()
        & ~F.col("is_corrupt")
    )
    assert q.count() + usable.count() == decoded.count()
    assert q.select(*LOG_POSITION).distinct().count() == q.count()


def test_dedupe_matches_brute_force(spark, odd_dir):
    messages = read_table(spark, odd_dir, "sensor_messages")
    got = {tuple(r[c] for c in LOG_POSITION) for r in dedupe_readings(messages).collect()}
    best = {}
    for r in messages.collect():
        vals, corrupt = decode(r.value)
        finite = all(vals[m] is not None and math.isfinite(vals[m]) for m in ("temperature", "humidity", "pressure"))
        if corrupt or vals["device_id"] is None or vals["ts"] is None or not finite:
            continue
        key = bytes(r.value)
        cand = (r.broker_time, r.topic.encode(), r.kafka_partition, r.log_offset)
        if key not in best or cand < best[key]:
            best[key] = cand
    want = {(c[1].decode(), c[2], c[3]) for c in best.values()}
    assert got == want


def test_encode_round_trip(spark, odd_dir):
    clean = dedupe_readings(read_table(spark, odd_dir, "sensor_messages"))
    encoded = encode_readings(clean)
    back = with_decoded(encoded).select(*LOG_POSITION, "device_id", "event_time", "temperature", "humidity", "pressure", "is_corrupt")
    joined = clean.alias("a").join(back.alias("b"), LOG_POSITION)
    assert joined.count() == clean.count()
    bad = joined.where(
        (F.col("a.device_id") != F.col("b.device_id"))
        | (F.col("a.event_time") != F.col("b.event_time"))
        | (F.col("a.temperature") != F.col("b.temperature"))
        | (F.col("a.humidity") != F.col("b.humidity"))
        | (F.col("a.pressure") != F.col("b.pressure"))
        | F.col("b.is_corrupt")
    )
    assert bad.count() == 0
    keyed = encoded.join(clean, LOG_POSITION).where(
        F.col("msg_key").cast("string") != F.col("device_id").cast("string")
    )
    assert keyed.count() == 0


def test_training_cap_is_global_first_n(spark, small_dir):
    clean = dedupe_readings(read_table(spark, small_dir, "sensor_messages"))
    n = 37
    got = [tuple(r[c] for c in LOG_POSITION) for r in training_cap(clean, n).collect()]
    rows = sorted(clean.collect(), key=lambda r: (r.event_time, r.topic.encode(), r.kafka_partition, r.log_offset))
    assert sorted(got) == sorted(tuple(r[c] for c in LOG_POSITION) for r in rows[:n])


def test_event_times_keep_seconds_and_guard_the_range(spark):
    # Made-up messages for the test: in range, before year 1, after year 9999, a string, no object.
    values = [
        b'{"device_id": 1, "timestamp": 1704067200}',
        b'{"device_id": 2, "timestamp": -62135596801}',
        b'{"device_id": 3, "timestamp": 253402300800}',
        b'{"device_id": 4, "timestamp": 253402300799}',
        b'{"device_id": 5, "timestamp": "1704067200"}',
        b'{"device_id": 6}',
        b"not json",
    ]
    rows = [("t", 0, i, v) for i, v in enumerate(values)] + [("t", 0, 0, values[0])]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, log_offset long, value binary")
    out = {r.log_offset: r for r in event_times(df).collect()}
    assert len(out) == len(values)
    assert out[0].timestamp == 1704067200
    assert out[0].event_time.isoformat().startswith("2024-01-01T00:00")
    assert out[1].timestamp == -62135596801 and out[1].event_time is None
    assert out[2].timestamp == 253402300800 and out[2].event_time is None
    assert out[3].event_time is not None and out[3].event_time.year == 9999
    assert out[5].timestamp is None and out[5].event_time is None
    assert out[6].device_id is None and out[6].event_time is None


def test_project_features_keeps_key_and_metrics(spark, odd_dir):
    clean = dedupe_readings(read_table(spark, odd_dir, "sensor_messages"))
    projected = project_features(clean)
    assert projected.columns == ["device_id", "temperature", "humidity", "pressure"]
    assert projected.exceptAll(clean.select(*projected.columns)).count() == 0
    assert projected.count() == clean.count()


def test_generated_decoding_code_is_small_enough_to_be_compiled(spark, small_dir, capsys):
    usable_readings(read_table(spark, small_dir, "sensor_messages", spread=False)).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM leaves longer methods uncompiled.
    assert sizes and max(sizes) < 8000


def test_readings_before_an_instant_are_those_of_the_clean_ones(spark, small_dir):
    messages, cut = read_table(spark, small_dir, "sensor_messages"), "2024-07-01T00:00:00Z"
    want = dedupe_readings(messages).where(F.col("event_time") < F.lit(cut).cast("timestamp")).collect()
    found = dedupe_readings(messages, before=cut).collect()
    assert want and len(found) == len(want) and set(found) == set(want)
