"""Rows of ready-made jobs against plain Python over the same raw tables."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwatch.operators.mqtt import bridge_messages, mqtt_ingest
from fleetwatch.operators.readings import LOG_POSITION, dedupe_readings
from fleetwatch.operators import reports
from fleetwatch.plans import detection, jobs
from fleetwatch.sources.tables import read_table
from fleetwatch.streaming import runs
from reference_decoder import METRICS, decode

PLACE = ("topic", "kafka_partition", "log_offset")


def utc(epoch):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=epoch)


@pytest.fixture(scope="module")
def messages(spark, small_dir):
    """{position: (value, broker day, decoded reading, usable)} of all distinct messages, and their rows per day."""
    rows = read_table(spark, small_dir, "sensor_messages").select(*PLACE, "value", "broker_time", F.unix_micros("broker_time").alias("at")).collect()
    found, days = {}, Counter()
    for r in rows:
        day = utc(r["at"] // 1_000_000).date()
        days[day] += 1
        reading, corrupt = decode(r.value)
        good = bool(r.value) and not corrupt and None not in reading.values() and all(math.isfinite(reading[m]) for m in METRICS)
        found[tuple(r)[:3]] = (r.value, r["at"], day, reading, good)
    return found, days


@pytest.fixture(scope="module")
def clean(messages):
    """{position: reading} of the first copy of each distinct usable message."""
    first = {}
    for place, (value, at, _, reading, good) in messages[0].items():
        if good:
            first[bytes(value)] = min(first.get(bytes(value), (at, place)), (at, place))
    return {place: messages[0][place][3] for _, place in first.values()}


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    return jobs.detect_anomalies_job(spark, small_dir).cache()


def test_features_and_quality_counts(spark, small_dir, messages, clean):
    found, days = messages
    for r in jobs.assemble_features_job(spark, small_dir).collect():
        want = [found[tuple(r)[:3]][3][m] for m in METRICS]
        assert [None if x is None or x != x else x for x in r.features] == [None if x is None or x != x else x for x in want]
        assert r.usable == (r.device_id is not None and all(x is not None and math.isfinite(x) for x in want))
    bad, all_of_day = Counter(), Counter(day for _, _, day, _, _ in found.values())
    for _, _, day, _, good in found.values():
        bad[day] += not good
    summary = defaultdict(int)
    for r in jobs.quarantine_summary_job(spark, small_dir).collect():
        summary[r.day] += r.messages
        assert r.share == pytest.approx(r.messages / all_of_day[r.day])
    assert dict(summary) == {day: n for day, n in bad.items() if n}
    kept = Counter(found[place][2] for place in clean)
    want = {(day, n, n - all_of_day[day], all_of_day[day] - bad[day] - kept[day]) for day, n in days.items()}
    assert {tuple(r) for r in jobs.duplicate_report_job(spark, small_dir).collect()} == want


def test_history_lookups(spark, small_dir, clean):
    device = min(r["device_id"] for r in clean.values())
    want = sorted((utc(r["ts"]), *place, *(r[m] for m in METRICS)) for place, r in clean.items() if r["device_id"] == device)
    rows = lambda df: [(r.event_time.replace(tzinfo=None), *tuple(r)[:3], *(r[m] for m in METRICS)) for r in df.collect()]
    assert sorted(rows(jobs.device_lookup_job(spark, small_dir))) == want
    assert rows(jobs.device_preview_job(spark, small_dir, n=3)) == want[:3]
    vitals = jobs.current_vitals(spark, small_dir).collect()
    stored = jobs.vitals_lake_write_job(spark, small_dir)
    assert sorted(map(str, stored.collect())) == sorted(map(str, vitals))
    preview = jobs.vitals_device_preview_job(spark, small_dir, n=4).collect()
    first = min(r.device_id for r in vitals)
    assert [r.measured_at for r in preview] == sorted(r.measured_at for r in vitals if r.device_id == first)[:4]


def test_alert_reports(spark, small_dir, labelled):
    registry, patients = (read_table(spark, small_dir, name) for name in ("device_registry", "patients"))
    vitals = jobs.detect_vital_anomalies_job(spark, small_dir).cache()
    owner = {r.device_id: r for r in registry.collect()}
    team = {r.user_id: r.care_team for r in patients.collect()}
    rows = labelled.select("device_id", F.unix_seconds("event_time").alias("at"), "is_anomaly", *LOG_POSITION).collect()
    by_day, by_team, by_model = Counter(), Counter(), Counter()
    for r in rows:
        by_day[r.device_id, utc(r["at"]).date(), "n"] += 1
        by_day[r.device_id, utc(r["at"]).date(), "flagged"] += r.is_anomaly
        if r.device_id in owner:
            by_model[owner[r.device_id].hw_model, "n"] += 1
            by_model[owner[r.device_id].hw_model, "flagged"] += r.is_anomaly
    for r in rows + vitals.select("device_id", F.unix_seconds("measured_at").alias("at"), "is_anomaly").collect():
        user = owner[r.device_id].user_id if r.device_id in owner else None
        if user in team:
            day = utc(r["at"]).date()
            week = day - dt.timedelta(days=day.weekday())
            by_team[team[user], user, week, "n"] += 1
            by_team[team[user], user, week, "flagged"] += r.is_anomaly
    summary = reports.anomaly_summary(labelled).collect()
    assert {(r.device_id, r.day): (r.readings, r.anomalies) for r in summary} == {k[:2]: (n, by_day[*k[:2], "flagged"]) for k, n in by_day.items() if k[2] == "n"}
    assert all(r.rate == pytest.approx(r.anomalies / r.readings) for r in summary)
    weekly = reports.alerts_by_care_team(labelled, vitals, registry, patients).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in weekly} == {k[:3]: (n, by_team[*k[:3], "flagged"]) for k, n in by_team.items() if k[3] == "n"}
    models = Counter()
    for r in reports.anomaly_rate_by_firmware(labelled, registry).collect():
        models[r.hw_model, "n"] += r.readings
        models[r.hw_model, "flagged"] += r.anomalies
    assert models == by_model
    user = next(owner[r.device_id].user_id for r in rows if r.is_anomaly and r.device_id in owner and owner[r.device_id].user_id is not None)
    own = {tuple(r)[3:] for r in rows if r.is_anomaly and r.device_id in owner and owner[r.device_id].user_id == user}
    assert {tuple(r)[:3] for r in jobs.user_anomaly_lookup_job(spark, small_dir, user).collect()} == own


def test_vitals_out_of_the_ordinary_are_flagged(spark):
    # Made-up vitals of two people, with one fever and one racing heart among ordinary values.
    rng = np.random.default_rng(3)
    rows = [(1 + i % 2, utc(1_700_000_000 + 60 * i), *map(float, rng.normal([70, 120, 80, 36.6], [3, 4, 3, 0.2]))) for i in range(400)]
    rows += [(1, utc(1_800_000_000), 70.0, 120.0, 80.0, 41.0), (2, utc(1_800_000_000), 190.0, 120.0, 80.0, 36.6), (2, utc(1_800_000_001), None, 1.0, 1.0, 1.0)]
    vitals = spark.createDataFrame(rows, "device_id long, measured_at timestamp, heart_rate double, systolic double, diastolic double, temperature double")
    found = detection.detect_vital_anomalies(vitals).collect()
    assert len(found) == 402 and all(r.is_anomaly for r in found if r.temperature > 40 or r.heart_rate > 150)
    assert 30 <= sum(r.is_anomaly for r in found) <= 42


def test_training_reports(spark, small_dir, clean, scratch):
    sizes = lambda rows: Counter(r["device_id"] for r in rows)
    held = lambda n: 0 if n == 1 else math.ceil(n / 5)
    cut = dt.datetime(2024, 7, 1)
    want = sizes(r for r in clean.values() if utc(r["ts"]) < cut)
    report = jobs.retrain_from_history_job(spark, small_dir, "2024-07-01T00:00:00Z").collect()
    assert {r.device_id: (r.n_rows, r.n_test, r.n_train) for r in report} == {d: (n, held(n), n - held(n)) for d, n in want.items()}
    for r in jobs.holdout_evaluation_job(spark, small_dir).collect():
        n = sizes(clean.values())[r.device_id]
        assert (r.n_train, r.n_test) == (n - held(n), held(n)) and 0 <= r.flagged_test <= r.n_test
        assert r.flag_rate == (pytest.approx(r.flagged_test / r.n_test) if r.n_test else None)
    scores = defaultdict(list)
    for r in jobs.anomaly_score_job(spark, small_dir).collect():
        scores[r.device_id].append(r.score)
    for r in jobs.contamination_threshold_job(spark, small_dir).collect():
        own = scores[r.device_id]
        assert r.threshold == pytest.approx(np.quantile(own, 0.9)) and (r.n, r.above) == (len(own), sum(s > r.threshold for s in own))
    trained = jobs.offline_training_job(spark, small_dir, cap=300, commits_path=f"{scratch}/commits").collect()
    assert sum(r.n_rows for r in trained) == 300 and all(r.n_test == held(r.n_rows) for r in trained)
    assert spark.read.parquet(f"{scratch}/commits").count() > 0


def test_dew_points(spark, small_dir, clean):
    for r in jobs.per_device_apply_job(spark, small_dir).collect():
        t, humidity = (clean[tuple(r)[:3]][m] for m in ("temperature", "humidity"))
        gamma = math.log(max(humidity, 1e-6) / 100) + 17.625 * t / (243.04 + t)
        assert r.dew_point == pytest.approx(243.04 * gamma / (17.625 - gamma))


def test_streams_equal_batch_jobs(spark, odd_dir):
    same = lambda a, b: sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))
    assert same(runs.stream_unify_metrics_run(spark, odd_dir), jobs.unify_metrics_job(spark, odd_dir))
    assert same(runs.mqtt_stream_bridge_run(spark, odd_dir), bridge_messages(mqtt_ingest(read_table(spark, odd_dir, "mqtt_packets"))))
    devices = dedupe_readings(read_table(spark, odd_dir, "sensor_messages")).groupBy("device_id").count().collect()
    updated = runs.stream_model_update_run(spark, odd_dir).collect()
    assert {r.device_id: r.n_train for r in updated} == {r.device_id: r["count"] for r in devices}
    assert same(runs.stream_detect_run(spark, odd_dir).drop("batch_id"), jobs.filter_anomalies_job(spark, odd_dir))
