from collections import Counter
from itertools import pairwise

from pyspark.sql import functions as F

from fleetwatch.functions.readings import METRICS
from fleetwatch.operators import models as model_table
from fleetwatch.operators.publish import publish
from fleetwatch.operators.readings import LOG_POSITION, READING_COLUMNS, dedupe_readings
from fleetwatch.plans import detection
from fleetwatch.sources.tables import read_table


def _same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_model_store_skips_unfinished_and_reloads(spark, small_dir, scratch):
    clean = dedupe_readings(read_table(spark, small_dir, "sensor_messages")).select(*LOG_POSITION, *READING_COLUMNS)
    root = f"{scratch}/models"
    stored = detection.fit_device_models(clean, root).toPandas()
    # A run that wrote its version folder but never committed it.
    first = model_table.latest_models(spark, root)
    unfinished = first.drop("model_version").withColumn("threshold", F.lit(-1.0))
    unfinished.write.parquet(f"{root}/versions/model_version={int(stored.model_version.max()) + 1}")
    latest = model_table.latest_models(spark, root).toPandas()
    assert set(latest.model_version) == set(stored.model_version)
    assert (latest.threshold >= 0).all()
    labelled = detection.predict_with_models(clean, root).select(*LOG_POSITION, "is_anomaly").toPandas()
    direct = detection.detect_anomalies(clean).select(*LOG_POSITION, "is_anomaly").toPandas()
    merged = labelled.merge(direct, on=LOG_POSITION)
    assert len(merged) == len(direct)
    assert (merged.is_anomaly_x == merged.is_anomaly_y).all()


def test_replaced_versions_follow_the_runs(spark, small_dir, scratch):
    clean = dedupe_readings(read_table(spark, small_dir, "sensor_messages")).select(*LOG_POSITION, *READING_COLUMNS)
    root = f"{scratch}/models"
    first_devices = clean.select("device_id").distinct().orderBy("device_id").limit(3)
    first = detection.fit_device_models(clean.join(first_devices, "device_id", "left_semi"), root).toPandas()
    second = detection.fit_device_models(clean, root).toPandas()
    v1, v2 = int(first.model_version.iloc[0]), int(second.model_version.iloc[0])
    assert v2 > v1
    replaced = model_table.replaced_versions(spark, root).toPandas().set_index("device_id")
    assert (replaced.model_version == v2).all()
    for device in replaced.index:
        want = v1 if device in set(first.device_id) else None
        got = replaced.loc[device, "replaced_version"]
        assert (got == want) if want is not None else (got != got or got is None)


def _files_per_folder(table):
    return Counter(f.rsplit("/", 1)[0] for f in table.inputFiles())


def test_a_busy_device_is_published_by_several_tasks(spark, scratch):
    # Made-up readings, half of them of one device.
    readings = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 50).cast("int").alias("device_id"),
        F.timestamp_seconds(F.lit(1704067200) + F.xxhash64("id") % 100_000).alias("event_time"), *[F.rand(k).alias(m) for k, m in enumerate(METRICS)],
    )
    publish(readings, "t", path=f"{scratch}/sink", partitions=8)
    sink = spark.read.parquet(f"{scratch}/sink").select("*", F.input_file_name().alias("file"), F.get_json_object(F.col("value").cast("string"), "$.timestamp").cast("long").alias("at"))
    by_file = {}
    for r in sink.collect():
        by_file.setdefault((r.file, bytes(r.msg_key)), []).append(r.at)
    busy = sorted(own for (_, key), own in by_file.items() if key == b"7")
    assert len(busy) >= 3 and max(map(len, busy)) < 1000 and sum(map(len, by_file.values())) == 4000
    assert all(own == sorted(own) for own in by_file.values()) and all(a[-1] <= b[0] for a, b in pairwise(busy))
