"""Promotion of new models, and personal models refitted every month."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from fleetwatch.operators import models as model_table
from fleetwatch.plans import detection, monthly, promotion

READING = "topic string, kafka_partition int, log_offset long, device_id int, event_time timestamp, temperature double, humidity double, pressure double"


def readings(spark, devices, seed, scratch):
    """Made-up readings: (device, number, centre) for each of ``devices``."""
    rng, rows = random.Random(seed), []
    for device, n, centre in devices:
        rows += [("t", seed, device * 1000 + i, device, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), rng.gauss(centre, 1), rng.gauss(40, 1), rng.gauss(1000, 1)) for i in range(n)]
    path = f"{scratch}/readings-{seed}"
    spark.createDataFrame(rows, READING).write.parquet(path)
    return spark.read.parquet(path)


def test_promoted_only_if_no_worse(spark, scratch):
    root = f"{scratch}/models"
    # Device 1 has moved since the old model, device 2 was moved only while the new one was trained, 3 is new, 4 is silent now.
    old = promotion.train_version(readings(spark, [(1, 200, 0), (2, 200, 20), (4, 50, 20), (5, 50, 20)], 1, scratch), root)
    new = promotion.train_version(readings(spark, [(1, 200, 20), (2, 200, 0), (3, 50, 20), (4, 50, 20)], 2, scratch), root)
    report = promotion.promote(readings(spark, [(1, 200, 20), (2, 200, 20), (3, 50, 20), (5, 9, 20)], 3, scratch), root, old, new)
    found = {r.device_id: r for r in report.collect()}
    assert {d: (r.n_test, r.old_version, r.new_version, r.promoted, r.current_version) for d, r in found.items()} == {
        1: (200, old, new, True, new), 2: (200, old, new, False, old), 3: (50, None, new, True, new), 4: (0, old, new, True, new),
    }
    assert found[1].old_flagged > 150 > 60 > found[1].new_flagged and found[3].old_flagged is None and found[4].old_flagged == 0
    chosen = {r.device_id: r.model_version for r in model_table.chosen_models(spark, root).select("device_id", "model_version").collect()}
    assert chosen == {1: new, 2: old, 3: new, 4: new}


def test_labels_depend_on_earlier_months_of_the_person_only(spark, scratch):
    rng, rows = random.Random(5), []
    # Person 1 wears two trackers, person 2 has one row in January, person 3 always the same values.
    owner = {10: 1, 11: 1, 20: 2, 30: 3, 40: None}
    for device in owner:
        for i in range(240):
            at = dt.datetime(2024, 1, 31, 23, 30) + dt.timedelta(hours=9 * i) if device == 20 else dt.datetime(2024, 1, 1) + dt.timedelta(hours=9 * i, seconds=device)
            rows.append((device, at, *((60.0, 120, 80, 36.5) if device == 30 else (rng.gauss(70, 3), rng.randint(110, 130), rng.randint(70, 90), rng.gauss(36.6, 0.2)))))
    schema = "device_id long, measured_at timestamp, heart_rate double, systolic int, diastolic int, temperature double"
    registry = spark.createDataFrame(list(owner.items()), "device_id long, user_id long")
    vitals = spark.createDataFrame(rows, schema)
    label = lambda table, name: {(r.device_id, r.measured_at): r for r in monthly.personal_vital_alerts(table, registry, f"{scratch}/{name}").collect()}
    found = label(vitals, "all")
    assert found.keys() == {(d, at) for d, at, *_ in rows if owner[d]}
    for r in found.values():
        month = r.measured_at.replace(day=1, hour=0, minute=0, second=0)
        assert r.month == month.date() and r.n_train == sum(owner[d] == r.user_id and at < month for d, at, *_ in rows)
        assert (r.is_anomaly is None) == (r.n_train == 0)
    assert not any(r.is_anomaly for r in found.values() if r.user_id == 3 or r.n_train == 1)
    steady = [r.is_anomaly for r in found.values() if r.user_id == 1 and r.n_train > 100]
    assert 0.03 < sum(steady) / len(steady) < 0.25
    # Neither other persons nor later months change a label.
    part = label(vitals.where("device_id < 20 and measured_at < '2024-03-01'").orderBy(F.desc("measured_at")), "part")
    assert len(part) > 200 and all(found[key].is_anomaly == r.is_anomaly for key, r in part.items())
    models = {r.person_month for r in model_table.read_models(spark, f"{scratch}/all/models").select("person_month").collect()}
    assert models == {f"{r.user_id} {r.month}" for r in found.values() if r.n_train}
    stored = Counter(r.user_id for r in spark.read.parquet(f"{scratch}/all/alerts").collect())
    assert stored == Counter(r.user_id for r in found.values() if r.is_anomaly)
