"""The main program: outcomes equal the batch answer however messages arrive, over a stop and a restart."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetwatch.operators.readings import LOG_POSITION, READING_COLUMNS, decode_readings, dedupe_readings, quarantine_bad_messages
from fleetwatch.plans import detection
from fleetwatch.sources.log import MESSAGE_SCHEMA
from fleetwatch.sources.tables import read_table
from fleetwatch.streaming.monitor import LiveMonitor

CUT = "2024-07-01T00:00:00Z"


def test_outcomes_equal_the_batch_answer(spark, small_dir, scratch):
    messages = read_table(spark, small_dir, "sensor_messages").where("kafka_partition < 3").cache()
    clean = dedupe_readings(messages).select(*LOG_POSITION, *READING_COLUMNS)
    before = F.col("event_time") < F.lit(CUT).cast("timestamp")
    models = f"{scratch}/models"
    detection.fit_device_models(clean.where(before), models)
    on_topic = messages.where("topic = 'iot-data'")
    stored = dedupe_readings(on_topic).select(*LOG_POSITION, *READING_COLUMNS)
    labels = {tuple(r)[:3]: r.is_anomaly for r in detection.predict_with_models(stored.where(~before), models).select(*LOG_POSITION, "is_anomaly").collect()}
    kept = {tuple(r) for r in stored.select(*LOG_POSITION).collect()}
    bad = {tuple(r) for r in quarantine_bad_messages(on_topic).select(*LOG_POSITION).collect()}
    want = set()
    for r in decode_readings(on_topic).select(*LOG_POSITION, "device_id", "event_time").collect():
        place = tuple(r)[:3]
        outcome = "quarantined" if place in bad else "stored" if place in kept else "retry"
        want.add((*r, outcome, labels.get(place)))
    assert {w[5] for w in want} == {"quarantined", "stored", "retry"} and {w[6] for w in want} >= {True, False}

    # Latest messages land first, so retries arrive before the copies that are kept.
    monitor = LiveMonitor(f"{scratch}/out", models, cut=CUT)
    ranked = messages.withColumn("part", F.ntile(3).over(Window.orderBy(F.desc("broker_time"), "log_offset"))).cache()
    for part in (1, 2, 3):
        ranked.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{scratch}/landing/{part}")
        if part != 2:
            stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landing/*")
            monitor.run(stream, lambda query: query.processAllAvailable() or True, "0 seconds")
            assert not spark.streams.active
    found = monitor.outcomes(spark).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert {tuple(r) for r in monitor.ingest.kept_positions(spark).collect()} == kept
    assert {tuple(r)[:3] for r in monitor.alerts_now(spark).collect()} == {place for place, flagged in labels.items() if flagged}
