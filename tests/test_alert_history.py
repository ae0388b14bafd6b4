"""Stored alerts: shares below and above each value against plain counting, and lookups by person."""

import datetime as dt
import random

from fleetwatch.operators import alerts


def test_shares_and_lookup(spark, scratch):
    # Made-up readings with many ties, negative and huge values.
    rng = random.Random(1)
    when = lambda i: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i)
    pick = lambda: rng.choice([-0.0, 0.0, 1.5, rng.uniform(-2, 2), rng.uniform(20, 21), 1e300, -1e300])
    rows = [("t", 0, i, rng.choice([1, 1, 1, 2, 3, 4]), when(i), pick(), float(rng.randint(0, 5)), rng.random() < 0.2) for i in range(600)]
    labelled = spark.createDataFrame(rows, "topic string, kafka_partition int, log_offset long, device_id int, event_time timestamp, temperature double, humidity double, is_anomaly boolean")
    registry = spark.createDataFrame([(1, 10), (2, 20), (3, None), (9, 10)], "device_id long, user_id long")
    history = alerts.alerts_by_metric(labelled.repartition(4), "sensor", "event_time", ("temperature", "humidity"), registry)
    alerts.store_alerts(history, f"{scratch}/history")
    want = {}
    for r in rows:
        if r[7] and r[3] in (1, 2):
            own = [o for o in rows if o[3] == r[3]]
            for k, metric in ((5, "temperature"), (6, "humidity")):
                shares = sum(o[k] < r[k] for o in own) / len(own), sum(o[k] > r[k] for o in own) / len(own)
                want[r[2], metric] = (10 * r[3], r[3], r[k], *shares)
    read = lambda users=None: {(r.log_offset, r.metric): (r.user_id, r.device_id, r.value, r.below, r.above) for r in alerts.alerts_of(spark, f"{scratch}/history", users).collect()}
    assert read() == want and len(want) > 100
    assert read([20, 20, 77]) == {k: v for k, v in want.items() if v[0] == 20} and read([]) == {}
    vitals = labelled.drop("topic", "kafka_partition", "log_offset").withColumnRenamed("event_time", "measured_at")
    tracker = alerts.alerts_by_metric(vitals, "tracker", "measured_at", ("humidity",), registry)
    assert tracker.columns == history.columns and tracker.where("topic is null").count() == len(want) / 2
