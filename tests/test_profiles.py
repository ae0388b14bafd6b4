"""Profiles of persons against plain sorting of made-up values."""

import datetime as dt
import random

from fleetwatch.operators.profiles import chat_profiles, store_profiles


def test_profiles(spark, scratch):
    rng = random.Random(12)
    names = {1: "  Ana \t Maria ", 2: " \n ", 3: None, 4: "José"}
    owner = {10: 1, 11: 1, 12: 2, 13: None, 14: 77, 15: 4}
    end = dt.datetime(2025, 1, 1)
    values = [
        (rng.choice([10, 10, 10, 11, 12, 13, 14]), end - dt.timedelta(hours=rng.randint(-48, 100 * 24)), rng.choice(["b", "a", "Z"]), rng.choice([1.0, 2.5, rng.gauss(0, 3), float("inf")]), "u")
        for _ in range(3000)
    ] + [(12, end - dt.timedelta(days=90), "edge", 1.0, "u"), (12, end, "late", 1.0, "u")]
    flags = [(d, at, rng.choice([True, False, None])) for d, at, *_ in values[:500]]
    frames = (
        spark.createDataFrame(values, "device_id long, event_time timestamp, metric string, value double, unit string"),
        spark.createDataFrame(flags, "device_id long, event_time timestamp, is_anomaly boolean"),
        spark.createDataFrame(list(owner.items()), "device_id long, user_id long"),
        spark.createDataFrame(list(names.items()), "user_id long, display_name string"),
    )
    found = {r.user_id: r for r in store_profiles(chat_profiles(*frames, "2025-01-01T00:00:00Z"), f"{scratch}/people").collect()}
    assert {u: r["name"] for u, r in found.items()} == {1: "Ana Maria", 2: None, 3: None, 4: "José"}
    recent = lambda at: end - dt.timedelta(days=90) <= at < end
    for user, r in found.items():
        own = {}
        for device, at, metric, value, _ in values:
            if owner[device] == user and recent(at) and value != float("inf"):
                own.setdefault(metric, []).append((at, value))
        want = []
        for metric, rows in sorted(own.items()):
            ranked, n = sorted(v for _, v in rows), len(rows)
            want.append((metric, "u", n, max(rows)[1], max(rows)[0], ranked[-(-n // 20) - 1], ranked[-(-19 * n // 20) - 1]))
        assert [tuple(m) for m in r.metrics] == want
        assert r.alerts == sum(owner[d] == user and recent(at) and bool(flag) for d, at, flag in flags)
    assert found[4].metrics == [] and len(found[1].metrics) == 3
