"""Erased devices leave every file; the rest stays where and as it was."""

import pytest
from pyspark.sql import functions as F

from fleetwatch.operators.erasure import DeviceStore, devices_of
from fleetwatch.operators.readings import quarantine_of_devices
from fleetwatch.operators.vitals import vitals_dedupe
from fleetwatch.plans import jobs
from fleetwatch.sources.tables import read_table


@pytest.mark.parametrize("buckets", [None, 4])
def test_erased_devices_leave_all_files(spark, scratch, buckets):
    rows = [(i % 20 if i % 7 else None, i, [i, None]) for i in range(200)]
    store = DeviceStore(spark, f"{scratch}/store", "notes", buckets)
    store.fill(spark.createDataFrame(rows, "device_id long, n int, more array<int>"))
    files = set(store.read().inputFiles())
    want = sorted(rows, key=str)
    assert sorted(map(tuple, store.read().collect()), key=str) == want
    for devices in ([3, 4], [3, 4], [999], [], [7, 3]):
        store.erase(devices)
        want = [r for r in want if r[0] not in devices]
        assert sorted(map(tuple, store.read().collect()), key=str) == want
        on_disk = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/store")
        assert {r.n for r in on_disk.select("n").collect()} == {r[1] for r in want}
    # Folders without an erased device were not written again.
    assert files & set(store.read().inputFiles())


@pytest.mark.parametrize("buckets", [None, 4])
def test_merged_rows_rewrite_only_their_folders(spark, scratch, buckets):
    largest = lambda old, new: old.unionByName(new).groupBy("device_id").agg(F.max("n").alias("n"))
    store = DeviceStore(spark, f"{scratch}/store", "levels", buckets)
    want = {i: 10 for i in (0, 1, 2, 3, 5)}
    store.fill(spark.createDataFrame(list(want.items()), "device_id long, n int"))
    # Known and new devices, rows that change nothing, the same batch again, and none.
    for batch in ([(1, 20), (9, 5), (9, 7), (5, 3)], [(1, 20), (9, 5), (9, 7), (5, 3)], [], [(4, 1), (8, 2)]):
        files = set(store.read().inputFiles())
        store.merge(spark.createDataFrame(batch, "device_id long, n int"), largest)
        for device, n in batch:
            want[device] = max(n, want.get(device, n))
        assert sorted(map(tuple, store.read().collect())) == sorted(want.items())
        assert files & set(store.read().inputFiles())
    store.erase([9, 4])
    assert {r.device_id for r in store.read().collect()} == want.keys() - {9, 4}


def test_late_pulls_merge_into_the_history(spark, odd_dir):
    merged = jobs.lake_merge_upsert_job(spark, odd_dir)
    want = vitals_dedupe(read_table(spark, odd_dir, "vitals_feed")).select(*merged.columns)
    assert want.count() == merged.count() > 0 and want.exceptAll(merged).isEmpty()


def test_devices_of_persons_and_of_quarantined_messages(spark):
    registry = spark.createDataFrame([(1, 5), (2, 5), (3, 6), (4, None)], "device_id long, user_id long")
    assert sorted(devices_of(registry, [5, 5, 8])) == [1, 2] and devices_of(registry, []) == []
    # Made up for the test: unusable messages with and without a telling key.
    values = [(b'{"device_id": 7}', b"8", 7), (b"{", b"8", 8), (b"{", b"x8", None), (b"", None, None), (None, b"9" * 30, None), (b"[]", b"-5", None)]
    messages = spark.createDataFrame([("t", 0, i, k, v, None) for i, (v, k, _) in enumerate(values)],
                                     "topic string, kafka_partition int, log_offset long, msg_key binary, value binary, broker_time timestamp")
    assert {r.log_offset: r.device_id for r in quarantine_of_devices(messages).collect()} == {i: d for i, (_, _, d) in enumerate(values)}


def test_filling_a_bucketed_store_works_out_its_rows_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.range(100).selectExpr("cast(id as int) as device_id").mapInPandas(counted, "device_id int")
    store = DeviceStore(spark, f"{scratch}/store", "counted", 4)
    store.fill(rows)
    assert store.read().count() == 100 and seen.value == 100
