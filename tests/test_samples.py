"""Samples kept by a stream equal those drawn from all readings at once."""

import datetime as dt

from pyspark.sql import functions as F

from fleetwatch.operators import models as model_table
from fleetwatch.streaming.runs import ModelUpdateStep
from fleetwatch.streaming.samples import DeviceSamples, draw

START = dt.datetime(2024, 1, 1)
SCHEMA = "topic string, kafka_partition int, log_offset long, device_id int, event_time timestamp, temperature double, humidity double, pressure double, value_sha string"


def readings(spark, devices, batch):
    """Made-up readings, so many of each device."""
    rows = [("t", batch, 10_000 * d + i, d, START + dt.timedelta(hours=i), float(i % 17), float(i % 13), 1000.0, f"{batch} {d} {i}") for d, n in devices.items() for i in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def test_samples_equal_those_of_all_readings(spark, scratch):
    samples, size = DeviceSamples(scratch, 40, fold_after=2), 40
    batches = [{1: 300, 2: 10, -3: 5}, {1: 500, 17: 60}, {}, {1: 200, 2: 20}, {2: 30}]
    seen = None
    for i, devices in enumerate(batches):
        new = readings(spark, devices, i)
        seen = new if seen is None else seen.union(new)
        for _ in range(1 + (i == 1)):
            samples.add(new, i)
        counts = {r.device_id: r["count"] for r in seen.groupBy("device_id").count().collect()}
        rows = seen.select("device_id", "value_sha", draw(F.col("value_sha")).alias("draw")).collect()
        want = {r.value_sha for r in rows if r.device_id in devices and r.draw * counts[r.device_id] < size}
        found = [r.value_sha for r in samples.of(new).collect()]
        assert set(found) == want and len(found) == len(want)
    # The large device has 1,000 readings; few of them were stored.
    assert 20 < samples.of(seen.where("device_id = 1")).count() < 70
    assert samples.rows.read(spark).where("device_id = 1").count() < 200


def test_models_follow_the_samples(spark, scratch):
    step = ModelUpdateStep(scratch, f"{scratch}/models", size=50)
    for i, devices in enumerate([{1: 30, 2: 30}, {1: 400}, {2: 5}]):
        new = readings(spark, devices, i).withColumn("replaces", F.lit(False))
        # The second batch also holds a better copy of an earlier reading.
        copies = readings(spark, {2: 3}, 0).withColumn("replaces", F.lit(True))
        for _ in range(2):
            step(new.union(copies) if i == 1 else new, i)
    models = model_table.latest_models(spark, f"{scratch}/models").select("device_id", "n_train").collect()
    trained = {r.device_id: r.n_train for r in models}
    assert trained == {1: step.samples.of(readings(spark, {1: 1}, 9)).count(), 2: 35} and 25 < trained[1] < 80
    versions = model_table.read_models(spark, f"{scratch}/models").groupBy("device_id").count().collect()
    assert {r.device_id: r["count"] for r in versions} == {1: 2, 2: 2}
