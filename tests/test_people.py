"""Peers and exports against plain counting over made-up people."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from fleetwatch.operators.people import peer_comparison, research_export


@pytest.fixture(scope="module")
def people(spark):
    rng = random.Random(8)
    patients = [(u, rng.choice(["F", "M", None]), rng.choice([1950, 1959, 1961, None])) for u in range(60)]
    registry = [(d, d // 2 if d % 11 else None) for d in range(130)]
    start = dt.datetime(2024, 3, 1)
    value = lambda: rng.choice([None, float("nan"), 60.0, 61.5, rng.uniform(50, 90)])
    vitals = [(rng.randrange(130), start + dt.timedelta(minutes=i), value(), rng.choice([None, 120, 121]), 80, 36.6) for i in range(900)]
    frames = (spark.createDataFrame(vitals, "device_id long, measured_at timestamp, heart_rate double, systolic int, diastolic int, temperature double"),
              spark.createDataFrame(registry, "device_id long, user_id long"), spark.createDataFrame(patients, "user_id long, sex string, birth_year int"))
    owner, known = dict(registry), {u: (s, y and y // 10 * 10) for u, s, y in patients}
    return frames, [(owner[v[0]], *v) for v in vitals if owner[v[0]] in known], known


def test_peers(people):
    frames, rows, known = people
    values = defaultdict(list)
    for user, _, _, rate, systolic, diastolic, temperature in rows:
        for metric, x in (("heart_rate", rate), ("systolic", systolic), ("diastolic", diastolic), ("body_temperature", temperature)):
            if x is not None and x == x and None not in known[user]:
                values[user, metric].append(float(x))
    typical = {key: sorted(own)[(len(own) + 1) // 2 - 1] for key, own in values.items()}
    want = set()
    for (user, metric), own in typical.items():
        peers = [t for (u, m), t in typical.items() if m == metric and u != user and known[u] == known[user]]
        shares = (sum(t < own for t in peers) / len(peers), sum(t > own for t in peers) / len(peers)) if peers else (None, None)
        want.add((user, metric, *known[user], len(values[user, metric]), own, len(peers), *shares))
    assert {tuple(r) for r in peer_comparison(*frames).collect()} == want


def test_export_tells_nobody_apart_but_keeps_the_rows(people):
    frames, rows, known = people
    found = research_export(*frames, "made-up secret", k=8).collect()
    again = research_export(*frames, "made-up secret", k=8).collect()
    other = {r.person for r in research_export(*frames, "another", k=8).collect()}
    assert sorted(map(str, found)) == sorted(map(str, again)) and not other & {r.person for r in found}
    by_person, by_user = defaultdict(list), defaultdict(list)
    for r in found:
        by_person[r.person].append((r.measured_at, str(r[4:])))
    for user, _, at, *vitals in rows:
        by_user[user].append((at, str(tuple(vitals))))
    assert len(found) == len(rows) and len(by_person) == len(by_user)
    # Each person's rows are those of one user, moved back by whole days.
    moved = {tuple((at - min(own)[0], v) for at, v in sorted(own)): (user, min(own)[0]) for user, own in by_user.items()}
    users = {}
    for person, own in by_person.items():
        users[person], first = moved[tuple((at - min(own)[0], v) for at, v in sorted(own))]
        back = first - min(own)[0]
        assert back.seconds == 0 and 1 <= back.days <= 365
    sizes = Counter(known[user] for user in by_user)
    assert all((r.sex, r.birth_decade) == (known[users[r.person]] if sizes[known[users[r.person]]] >= 8 else (None, None)) for r in found)
    assert {n >= 8 for n in sizes.values()} == {True, False}
