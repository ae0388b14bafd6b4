"""Room conditions beside tracker vitals, against a search over all pairs."""

import random
from datetime import datetime, timedelta

import pytest

from fleetwatch.operators.context import vitals_in_context
from fleetwatch.plans.jobs import current_vitals, vitals_in_context_job

START = datetime(2024, 5, 1)


@pytest.mark.parametrize("hours", [0, 5, 24])
def test_latest_room_reading_of_the_same_owner(spark, hours):
    rng = random.Random(hours)
    # Made up for the test: devices 1-3 and 11-12 have owners, 4 and 13 have none, 5 and 14 are unknown.
    owners = {1: 70, 2: 70, 3: 71, 4: None, 11: 70, 12: 71, 13: None}
    registry = spark.createDataFrame(list(owners.items()), "device_id long, user_id long")
    at = lambda: START + timedelta(hours=rng.randint(0, 150))
    rooms = [(rng.choice("ab"), rng.randint(0, 1), k, rng.randint(1, 5), at(), float(k), 40.0, 1000.0) for k in range(60)]
    clean = spark.createDataFrame(rooms, "topic string, kafka_partition int, log_offset long, device_id int, event_time timestamp, temperature double, humidity double, pressure double")
    keys = sorted({(rng.randint(11, 14), at()) for _ in range(120)})
    vitals = spark.createDataFrame([(d, t, 60.0, 120, None, 36.5, "app") for d, t in keys],
                                   "device_id long, measured_at timestamp, heart_rate double, systolic int, diastolic int, temperature double, source_app string")
    want = {}
    for device, time in keys:
        if owners.get(device) is not None:
            near = [r for r in rooms if owners.get(r[3]) == owners[device] and timedelta(0) <= time - r[4] <= timedelta(hours=hours)]
            best = min(near, key=lambda r: (time - r[4], r[:3]), default=None)
            want[device, time] = (owners[device], *((best[3], best[4], best[5]) if best else (None,) * 3))
    found = vitals_in_context(vitals, clean, registry, hours * 3600).collect()
    assert {(r.device_id, r.measured_at): (r.user_id, r.sensor_id, r.sensed_at, r.room_temperature) for r in found} == want
    assert len(found) == len(want) and any(w[1] for w in want.values())


def test_every_owned_tracker_row_appears_once(spark, odd_dir):
    found = vitals_in_context_job(spark, odd_dir)
    registry = spark.read.parquet(f"{odd_dir}/device_registry.parquet").where("user_id is not null")
    assert found.count() == current_vitals(spark, odd_dir).join(registry, "device_id").count() > 0
