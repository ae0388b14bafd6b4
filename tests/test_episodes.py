"""Alert episodes against a direct walk over each device's flagged readings in time order."""

from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import types as T

from fleetwatch.operators import reports
from fleetwatch.operators.readings import LOG_POSITION, READING_COLUMNS, dedupe_readings
from fleetwatch.plans import detection
from fleetwatch.plans.detection import SENSOR_FOREST, SENSOR_IDS, SENSOR_KEY
from fleetwatch.sources.tables import read_table

COLS = ["device_id", "episode", "episode_start", "episode_end", "duration_seconds", "anomalies", "peak_score", "peak_time"]


def walk_episodes(rows: pd.DataFrame, gap_seconds: int) -> list[tuple]:
    """Episodes by walking each device's flagged readings one by one."""
    flagged = rows[rows.is_anomaly.astype("boolean").fillna(False).astype(bool) & rows.event_time.notna()]
    out = []
    for device, group in flagged.groupby("device_id"):
        group = group.sort_values("event_time", kind="mergesort")
        current = None
        number = 0
        for t, score in zip(group.event_time, group.score):
            t = pd.Timestamp(t).to_pydatetime().replace(tzinfo=None)
            if current is None or (t - current["end"]) > timedelta(seconds=gap_seconds):
                if current is not None:
                    out.append(_close(device, number, current))
                number += 1
                current = {"start": t, "end": t, "n": 0, "peak": (score, t)}
            current["end"] = t
            current["n"] += 1
            if score > current["peak"][0]:
                current["peak"] = (score, t)
        out.append(_close(device, number, current))
    return sorted(out)


def _close(device, number, ep):
    duration = int((ep["end"] - ep["start"]) // timedelta(seconds=1))
    return (device, number, ep["start"], ep["end"], duration, ep["n"], float(ep["peak"][0]), ep["peak"][1])


def _rows(df) -> list[tuple]:
    out = []
    for r in df.select(*COLS).collect():
        start, end, peak = (x.astimezone(timezone.utc).replace(tzinfo=None) if x.tzinfo else x
                            for x in (r.episode_start, r.episode_end, r.peak_time))
        out.append((r.device_id, r.episode, start, end, r.duration_seconds, r.anomalies, float(r.peak_score), peak))
    return sorted(out)


@pytest.fixture(scope="module")
def made_up(spark):
    """Flagged and plain readings made up for the test: ties, exact gaps, nulls, multi-day runs."""
    t0 = datetime(2024, 3, 1, 23, 10, 0)
    minutes = lambda m: t0 + timedelta(minutes=m)
    rows = [
        # device a: a run crossing midnight and several hour buckets, with 60-minute steps (still one episode)
        ("a", minutes(0), 0.61, True), ("a", minutes(60), 0.70, True), ("a", minutes(120), 0.70, True),
        ("a", minutes(180), 0.65, True),
        # a plain reading inside the run does not break it
        ("a", minutes(200), 0.10, False),
        # one second over the gap starts a new episode
        ("a", minutes(240) + timedelta(seconds=1), 0.80, True),
        # repeated times and repeated rows
        ("a", minutes(500), 0.90, True), ("a", minutes(500), 0.90, True), ("a", minutes(500), 0.95, True),
        # null flags and null times are not alerts
        ("a", minutes(520), 0.99, None), ("a", None, 0.99, True),
        # device b: isolated alerts far apart, one per episode
        ("b", minutes(5), 0.7, True), ("b", minutes(5 + 24 * 60), 0.7, True), ("b", minutes(5 + 48 * 60), 0.6, True),
        # device c: only plain readings
        ("c", minutes(1), 0.2, False),
    ]
    schema = T.StructType([
        T.StructField("device_id", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("is_anomaly", T.BooleanType()),
    ])
    df = spark.createDataFrame(rows, schema).selectExpr(
        "device_id", "to_utc_timestamp(event_time, 'UTC') AS event_time", "score", "is_anomaly"
    )
    return df, pd.DataFrame(rows, columns=["device_id", "event_time", "score", "is_anomaly"])


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 86400, 10**8])
def test_made_up_episodes_match_walk(made_up, bucket_seconds):
    df, pdf = made_up
    got = _rows(reports.alert_episodes(df, 3600, bucket_seconds))
    assert got == walk_episodes(pdf, 3600)
    # the run across midnight is one episode of four alerts
    assert got[0][1:6] == (1, datetime(2024, 3, 1, 23, 10), datetime(2024, 3, 2, 2, 10), 3 * 3600, 4)
    # ties in score go to the earliest reading
    assert got[0][7] == datetime(2024, 3, 2, 0, 10)


def test_episodes_of_labelled_readings_match_walk(spark, small_dir):
    clean = dedupe_readings(read_table(spark, small_dir, "sensor_messages"))
    clean = clean.select(*LOG_POSITION, *READING_COLUMNS)
    rows = detection.fit_and_label(clean, SENSOR_KEY, SENSOR_IDS, SENSOR_FOREST).rows
    labelled = rows.select("device_id", "event_time", "score", "is_anomaly").cache()
    pdf = labelled.toPandas()
    assert pdf.is_anomaly.any()
    for gap in (600, 3600):
        assert _rows(reports.alert_episodes(labelled, gap, 900)) == walk_episodes(pdf, gap)
    assert _rows(detection.alert_episodes(clean)) == walk_episodes(pdf, 3600)
