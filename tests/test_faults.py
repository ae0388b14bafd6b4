"""Recall of reported faults against a count over all pairs, and the split of messages parsed once."""

from datetime import datetime, timedelta

from fleetwatch.config import materialize
from fleetwatch.operators.readings import clean_of, dedupe_readings, parsed_messages, quarantine_bad_messages, quarantined
from fleetwatch.operators.reports import fault_recall
from fleetwatch.sources.tables import read_table

START = datetime(2024, 5, 1)


def test_fault_recall_counts_each_reading_once(spark):
    hour = lambda h: None if h is None else START + timedelta(hours=7 * h)
    # Made up for the test: overlapping, repeated, open and unseen faults, and one without a kind.
    faults = [(1, 7, "a", 2, 4), (2, 7, "a", 3, 6), (2, 7, "a", 3, 6), (3, 7, "b", 5, None), (4, 8, None, 0, 1), (5, 9, "c", 0, 9), (6, 8, "a", None, 3)]
    rows = [("t", 0, 10 * d + h, d, hour(h), (h + d) % 3 == 0) for d in (7, 8) for h in range(10)]
    labelled = spark.createDataFrame(rows, "topic string, kafka_partition int, log_offset long, device_id int, event_time timestamp, is_anomaly boolean")
    log = spark.createDataFrame([(i, d, k, hour(s), hour(e)) for i, d, k, s, e in faults],
                                "fault_id long, device_id long, fault_kind string, started_at timestamp, ended_at timestamp")
    lies_in = lambda r, f: r[3] == f[1] and f[3] is not None and hour(f[3]) <= r[4] and (f[4] is None or r[4] <= hour(f[4]))
    want = {}
    for kind in {f[2] for f in faults}:
        own = [f for f in faults if f[2] == kind]
        observed = [f for f in own if any(lies_in(r, f) for r in rows)]
        detected = [f for f in own if any(lies_in(r, f) and r[5] for r in rows)]
        inside = [r for r in rows if any(lies_in(r, f) for f in own)]
        outside = [r for r in rows if r[3] in {f[1] for f in own} and not any(lies_in(r, f) for f in faults)]
        want[kind] = (len(own), len(observed), len(detected), len(detected) / len(observed) if observed else None,
                      len(inside), sum(r[5] for r in inside), len(outside), sum(r[5] for r in outside))
    found = fault_recall(labelled, log).collect()
    assert {r.fault_kind: tuple(r)[1:] for r in found} == want and len(found) == len(want)


def test_one_parse_gives_quarantine_and_readings(spark, odd_dir):
    messages = read_table(spark, odd_dir, "sensor_messages")
    parsed = materialize(parsed_messages(messages))
    for got, want in ((quarantined(parsed), quarantine_bad_messages(messages)), (clean_of(parsed), dedupe_readings(messages))):
        got, want = materialize(got), materialize(want)
        assert got.columns == want.columns and want.count() == got.count() > 0
        assert got.exceptAll(want).isEmpty()
