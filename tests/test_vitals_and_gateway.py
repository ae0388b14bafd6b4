import math
import re

from pyspark.sql import functions as F

from fleetwatch.operators.mqtt import mqtt_ingest, topic_filter
from fleetwatch.operators.unify import plausibility_check, unify_metrics
from fleetwatch.operators.readings import dedupe_readings
from fleetwatch.operators.vitals import VITAL_COLUMNS, VITAL_KEY, keyed, merge_upsert, vitals_dedupe, vitals_normalize
from fleetwatch.sources.tables import read_table
from reference_decoder import decode


def _pref(r):
    def num(v):
        if v is None:
            return (0, 0.0)
        if isinstance(v, float) and math.isnan(v):
            return (2, 0.0)
        return (1, float(v))

    return (r.fetched_at, num(r.heart_rate), num(r.systolic), num(r.diastolic), num(r.temperature), r.source_app or "")


def test_vitals_dedupe_matches_brute_force(spark, odd_dir):
    normalized = vitals_normalize(read_table(spark, odd_dir, "vitals_feed")).collect()
    best = {}
    for r in normalized:
        if r.device_id is None or r.measured_at is None:
            continue
        k = (r.device_id, r.measured_at)
        if k not in best or _pref(r) > _pref(best[k]):
            best[k] = r
    got = {(r.device_id, r.measured_at): r for r in vitals_dedupe(read_table(spark, odd_dir, "vitals_feed")).collect()}
    assert set(got) == set(best)
    for k, r in best.items():
        assert _pref(got[k]) == _pref(r)


def test_merge_equals_all_at_once_and_is_idempotent(spark, odd_dir):
    normalized = keyed(vitals_normalize(read_table(spark, odd_dir, "vitals_feed")))
    cut = F.lit("2024-07-01T00:00:00Z").cast("timestamp")
    history = vitals_dedupe(read_table(spark, odd_dir, "vitals_feed").where(F.col("fetched_at") <= cut))
    batch = normalized.where(F.col("fetched_at") > cut)
    once = merge_upsert(history, batch)
    twice = merge_upsert(once, batch)
    full = vitals_dedupe(read_table(spark, odd_dir, "vitals_feed"))
    assert once.exceptAll(full).count() == 0 and full.exceptAll(once).count() == 0
    assert twice.exceptAll(once).count() == 0 and once.count() == twice.count()


def test_unify_and_plausibility(spark, small_dir):
    clean = dedupe_readings(read_table(spark, small_dir, "sensor_messages"))
    vitals = vitals_dedupe(read_table(spark, small_dir, "vitals_feed"))
    catalog = read_table(spark, small_dir, "metric_catalog")
    unified = unify_metrics(clean, vitals, catalog).cache()
    n_vital_values = sum(
        1
        for r in vitals.collect()
        for v in (r.heart_rate, r.systolic, r.diastolic, r.temperature)
        if v is not None and not (isinstance(v, float) and math.isnan(v))
    )
    assert unified.where("feed = 'tracker'").count() == n_vital_values
    assert unified.where("feed = 'sensor'").count() == 3 * clean.count()
    metrics = {r.metric for r in catalog.collect()}
    assert {r.metric for r in unified.select("metric").distinct().collect()} <= metrics
    bad = plausibility_check(unified, catalog)
    assert bad.where((F.col("value") >= F.col("plausible_min")) & (F.col("value") <= F.col("plausible_max"))).count() == 0


def test_mqtt_ingest_matches_brute_force(spark, odd_dir):
    packets = read_table(spark, odd_dir, "mqtt_packets")
    rows = packets.collect()
    assert topic_filter(packets).count() == sum(1 for r in rows if re.fullmatch(r"iot/device/[^/]*", r.topic))
    best = {}
    for r in rows:
        if not re.fullmatch(r"iot/device/[^/]*", r.topic):
            continue
        vals, corrupt = decode(r.payload)
        finite = all(vals[m] is not None and math.isfinite(vals[m]) for m in ("temperature", "humidity", "pressure"))
        if corrupt or vals["device_id"] is None or vals["ts"] is None or not finite:
            continue
        k = bytes(r.payload)
        if k not in best or (r.received_at, r.packet_id) < best[k]:
            best[k] = (r.received_at, r.packet_id)
    got = {r.packet_id for r in mqtt_ingest(packets).collect()}
    assert got == {p for _, p in best.values()}
