"""Daily levels and their shifts against plain walks over the days."""

import datetime as dt
import random
from zoneinfo import ZoneInfo

import pytest

from fleetwatch.operators.baseline import level_shifts, personal_baseline


def test_means_of_the_days_before(spark):
    rng = random.Random(6)
    zones = {10: "America/New_York", 20: "Asia/Kolkata"}
    owner = {1: 10, 2: 10, 3: 20, 4: None, 5: 99}
    start, rows = dt.datetime(2024, 2, 20, tzinfo=dt.timezone.utc), []
    for _ in range(900):
        # A gap of over four weeks in summer.
        day = rng.choice([rng.uniform(0, 60), rng.uniform(100, 130)])
        rows.append(("sensor", rng.randint(1, 6), start + dt.timedelta(days=day), rng.choice(["a", "b"]), rng.choice([rng.uniform(-5, 5), 1.0, float("inf")]), "u"))
    unified = spark.createDataFrame(rows, "feed string, device_id long, event_time timestamp, metric string, value double, unit string")
    registry = spark.createDataFrame(list(owner.items()), "device_id long, user_id long")
    patients = spark.createDataFrame(list(zones.items()), "user_id long, timezone string")
    days = {}
    for _, device, when, metric, value, _ in rows:
        user = owner.get(device)
        if user in zones and value != float("inf"):
            days.setdefault((user, metric), {}).setdefault(when.astimezone(ZoneInfo(zones[user])).date(), []).append(value)
    found = {(r.user_id, r.metric, r.day): r for r in personal_baseline(unified, registry, patients).collect()}
    assert found.keys() == {(*key, day) for key, own in days.items() for day in own}
    for key, own in days.items():
        for day, values in own.items():
            r = found[*key, day]
            before = [v for k in range(1, 29) for v in own.get(day - dt.timedelta(days=k), [])]
            assert (r.readings, r.min_value, r.max_value, r.baseline_readings) == (len(values), min(values), max(values), len(before))
            assert r.mean_value == pytest.approx(sum(values) / len(values))
            assert r.baseline_mean == (pytest.approx(sum(before) / len(before)) if before else None)
    assert any(r.baseline_readings == 0 for r in found.values())


def test_shift_is_the_best_of_all_splits(spark):
    rng = random.Random(3)
    start, rows = dt.date(2024, 1, 1), []
    for user in range(40):
        level, days = rng.choice([0.0, 3.0]), sorted(rng.sample(range(90), rng.choice([5, 13, 14, 15, 60])))
        for i, day in enumerate(days):
            value = 5.0 if user % 9 == 0 else 10 + rng.random() + level * (i > len(days) / 3)
            rows.append((user, "a", start + dt.timedelta(days=day), rng.choice([value, value, 500.0]) if user % 4 == 0 else value))
    rows += [(99, "a", start + dt.timedelta(days=i), float(i in (9, 10))) for i in range(20)]
    catalog = spark.createDataFrame([("a", 0.0, 100.0), ("a", 0.0, 100.0)], "metric string, plausible_min double, plausible_max double")
    baseline = spark.createDataFrame(rows, "user_id long, metric string, day date, mean_value double")
    squares = lambda x: sum((v - sum(x) / len(x)) ** 2 for v in x)
    want = {}
    for user in {r[0] for r in rows}:
        own = sorted((day, round(v, 6)) for u, _, day, v in rows if u == user and v <= 100)
        values = [v for _, v in own]
        if len(own) >= 14 and len(set(values)) > 1:
            gains = {k: round(1 - (squares(values[:k]) + squares(values[k:])) / squares(values), 9) for k in range(7, len(own) - 6)}
            k = max(gains, key=lambda k: (gains[k], -k))
            want[user] = (own[k][0], k, len(own) - k, *map(pytest.approx, (sum(values[:k]) / k, sum(values[k:]) / (len(own) - k), gains[k])))
    found = {r.user_id: tuple(r[2:]) for r in level_shifts(baseline, catalog).collect()}
    assert found == want and 9 < len(found) < 41
