"""Reports over clean readings against DuckDB SQL over the same clean rows."""

import pytest

from compare import duckdb_rows, spark_rows
from fleetwatch.operators import reports
from fleetwatch.operators.readings import dedupe_readings
from fleetwatch.operators.vitals import vitals_dedupe
from fleetwatch.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    clean = dedupe_readings(read_table(spark, d, "sensor_messages")).cache()
    vitals = vitals_dedupe(read_table(spark, d, "vitals_feed")).cache()
    return d, clean, vitals, _utc(clean.toPandas()), _utc(vitals.toPandas())


def _utc(pdf):
    for c in pdf.columns:
        if str(pdf[c].dtype).startswith("datetime64"):
            pdf[c] = pdf[c].dt.tz_localize("UTC")
    return pdf


def _check(tables, df, sql):
    d, _, _, clean_pd, vitals_pd = tables
    cols = df.columns
    want = duckdb_rows(d, sql, cols, {"clean": clean_pd, "vitals": vitals_pd})
    assert spark_rows(df, cols) == want


def test_late_arrival(tables):
    _, clean, *_ = tables
    _check(tables, reports.late_arrival_report(clean), """
        WITH l AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
                          floor((epoch_us(broker_time) - epoch_us(event_time)) / 1e6)::BIGINT AS lag FROM clean)
        SELECT day, count(*) AS readings, count(*) FILTER (WHERE lag > 3600) AS late,
               count(*) FILTER (WHERE lag < 0) AS ahead, max(lag) AS max_lag_seconds FROM l GROUP BY day""")


def test_distinct_devices(tables):
    _, clean, *_ = tables
    _check(tables, reports.distinct_devices(clean), """
        SELECT device_id, count(*) AS readings, min(event_time) AS first_seen, max(event_time) AS last_seen
        FROM clean GROUP BY device_id""")


def test_device_daily_stats(tables):
    _, clean, *_ = tables
    _check(tables, reports.device_daily_stats(clean), """
        SELECT device_id, CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS readings,
          min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS mean_temperature,
          min(humidity) AS min_humidity, max(humidity) AS max_humidity, avg(humidity) AS mean_humidity,
          min(pressure) AS min_pressure, max(pressure) AS max_pressure, avg(pressure) AS mean_pressure
        FROM clean GROUP BY ALL""")


def test_device_outages(tables):
    _, clean, *_ = tables
    _check(tables, reports.device_outages(clean, 6 * 3600), """
        WITH d AS (SELECT DISTINCT device_id, event_time FROM clean),
        p AS (SELECT device_id, lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS gap_start,
                     event_time AS gap_end FROM d)
        SELECT device_id, gap_start, gap_end,
               floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1e6)::BIGINT AS gap_seconds
        FROM p WHERE epoch_us(gap_end) - epoch_us(gap_start) > 21600000000::BIGINT""")


def test_misrouted(tables):
    _, clean, *_ = tables
    _check(tables, reports.misrouted_messages(clean), """
        SELECT topic, device_id, count(*) AS readings, max(broker_time) AS last_seen
        FROM clean WHERE topic <> 'iot-data' GROUP BY ALL""")


def test_registry_check(spark, tables):
    d, clean, *_ = tables
    registry = read_table(spark, d, "device_registry")
    _check(tables, reports.registry_check(clean, registry), """
        SELECT c.topic, c.kafka_partition, c.log_offset, c.device_id, c.event_time,
          CASE WHEN r.device_id IS NULL THEN 'unknown_device'
               WHEN c.event_time < r.registered_at THEN 'before_registration'
               WHEN r.retired_at IS NOT NULL AND c.event_time >= r.retired_at THEN 'after_retirement' END AS reason
        FROM clean c LEFT JOIN device_registry r ON CAST(c.device_id AS BIGINT) = r.device_id
        WHERE reason IS NOT NULL""")


def test_fleet_inventory(spark, tables):
    d, clean, vitals, *_ = tables
    registry = read_table(spark, d, "device_registry")
    _check(tables, reports.fleet_inventory(registry, clean, vitals), """
        WITH n AS (SELECT device_id, count(*) AS k FROM (
                     SELECT CAST(device_id AS BIGINT) AS device_id FROM clean
                     UNION ALL SELECT device_id FROM vitals) GROUP BY device_id)
        SELECT device_kind, hw_model,
               regexp_replace(regexp_replace(firmware, '^\\s+|\\s+$', '', 'g'), '^[vV]', '') AS firmware,
               count(*) AS devices, count(*) FILTER (WHERE retired_at IS NULL) AS in_service,
               coalesce(sum(k), 0)::BIGINT AS readings
        FROM device_registry r LEFT JOIN n USING (device_id) GROUP BY ALL""")


def test_silent_devices(spark, tables):
    d, clean, vitals, *_ = tables
    registry = read_table(spark, d, "device_registry")
    _check(tables, reports.silent_devices(registry, clean, vitals, "2024-10-01T00:00:00Z", 7), """
        WITH t AS (SELECT CAST(device_id AS BIGINT) AS device_id, event_time AS t FROM clean
                   UNION ALL SELECT device_id, measured_at FROM vitals),
        s AS (SELECT device_id, max(t) AS last_seen,
                     count(*) FILTER (WHERE t >= TIMESTAMPTZ '2024-09-24 00:00:00+00') AS recent
              FROM t WHERE t < TIMESTAMPTZ '2024-10-01 00:00:00+00' GROUP BY device_id)
        SELECT r.device_id, r.device_kind, r.user_id, s.last_seen
        FROM device_registry r LEFT JOIN s USING (device_id)
        WHERE r.registered_at <= TIMESTAMPTZ '2024-10-01 00:00:00+00'
          AND (r.retired_at IS NULL OR r.retired_at > TIMESTAMPTZ '2024-10-01 00:00:00+00')
          AND coalesce(s.recent, 0) = 0""")


def test_patient_vitals_daily(spark, tables):
    d, _, vitals, *_ = tables
    registry = read_table(spark, d, "device_registry")
    patients = read_table(spark, d, "patients")
    _check(tables, reports.patient_vitals_daily(vitals, registry, patients), """
        SELECT r.user_id, CAST(timezone(p.timezone, v.measured_at) AS DATE) AS day, count(*) AS readings,
               avg(CASE WHEN NOT isnan(v.heart_rate) THEN v.heart_rate END) AS mean_heart_rate,
               max(v.systolic) AS max_systolic, min(v.diastolic) AS min_diastolic
        FROM vitals v JOIN device_registry r ON v.device_id = r.device_id
        JOIN patients p ON r.user_id = p.user_id
        GROUP BY ALL""")


def test_normal_range_within_rank_tolerance(tables):
    _, clean, _, clean_pd, _ = tables
    import math

    out = reports.device_normal_range(clean).toPandas().set_index("device_id")
    for device, g in clean_pd.groupby("device_id"):
        n = len(g)
        assert out.loc[device, "readings"] == n
        for m in ("temperature", "humidity", "pressure"):
            values = sorted(g[m])
            for q, col in ((0.05, f"p05_{m}"), (0.95, f"p95_{m}")):
                target = max(1, math.ceil(q * n))
                got = out.loc[device, col]
                ranks = [i + 1 for i, v in enumerate(values) if v == got]
                assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
