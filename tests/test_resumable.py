"""Runs of the trainer that go on from the last one's offsets, against a walk over the log."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fleetwatch.operators import models as model_table
from fleetwatch.plans import resumable
from fleetwatch.sources.tables import read_table
from reference_decoder import METRICS, decode

RUNS = ["2024-03-01T00:00:00Z", "2024-09-01T00:00:00Z", "2024-09-01T00:00:00Z", "2025-01-01T00:00:00Z"]


def walk(rows, run_times):
    """{(run, device): n_rows}: each partition from where it was left to the first message at or after the run's time."""
    partitions, left, sizes = {}, {}, {}
    for r in rows:
        partitions.setdefault(r.kafka_partition, {})[r.log_offset] = r
    for run, run_at in enumerate(run_times):
        end, used = dt.datetime.fromisoformat(run_at).replace(tzinfo=None), {}
        for partition, own in partitions.items():
            for offset in sorted(o for o in own if o >= left.get(partition, 0)):
                if own[offset].broker_time >= end:
                    left[partition] = offset
                    break
                left[partition] = offset + 1
                reading, corrupt = decode(own[offset].value)
                if own[offset].value and not corrupt and None not in reading.values() and all(math.isfinite(reading[m]) for m in METRICS):
                    used[bytes(own[offset].value)] = reading["device_id"]
        for device in used.values():
            sizes[run, device] = sizes.get((run, device), 0) + 1
    return sizes


def test_runs_use_each_message_once(spark, small_dir, scratch, monkeypatch):
    # Few devices, as each gets a model in every run.
    messages = read_table(spark, small_dir, "sensor_messages").where("kafka_partition < 2").cache()
    root, versions = f"{scratch}/trainer", []
    for run, run_at in enumerate(RUNS):
        if run == 1:
            with monkeypatch.context() as broken:
                # Models and offsets are written, but the commit fails.
                broken.setattr(model_table.F, "current_timestamp", lambda: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    resumable.train_next(messages, root, run_at)
            assert model_table.committed_versions(spark, root).count() == 1
        resumable.train_next(messages, root, run_at)
        versions.append(model_table.committed_versions(spark, root).agg(F.max("model_version")).first()[0])
    assert versions == sorted(set(versions))
    want = walk(messages.where("topic = 'iot-data'").withColumn("broker_time", F.to_utc_timestamp("broker_time", "UTC")).collect(), RUNS)
    found = resumable.training_runs(spark, root).collect()
    assert {(versions.index(r.model_version), r.device_id): r.n_rows for r in found} == want
    assert {run for run, _ in want} == {0, 1, 3}
    for r in found:
        assert r.n_test == (0 if r.n_rows == 1 else math.ceil(r.n_rows / 5)) and r.n_train == r.n_rows - r.n_test and r.threshold is not None
    last = {}
    for run, device in want:
        last[device] = max(run, last.get(device, 0))
    assert {r.device_id: versions.index(r.model_version) for r in model_table.latest_models(spark, root).select("device_id", "model_version").collect()} == last
