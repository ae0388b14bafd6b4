"""Monthly drift per device against DuckDB SQL over the same labelled readings."""

from compare import duckdb_rows, spark_rows
from fleetwatch.functions.readings import METRICS
from fleetwatch.operators import reports
from fleetwatch.operators.readings import LOG_POSITION, READING_COLUMNS, dedupe_readings
from fleetwatch.plans import detection
from fleetwatch.plans.detection import SENSOR_FOREST, SENSOR_IDS, SENSOR_KEY
from fleetwatch.sources.tables import read_table


def test_device_drift_matches_sql(spark, small_dir):
    clean = dedupe_readings(read_table(spark, small_dir, "sensor_messages")).select(*LOG_POSITION, *READING_COLUMNS)
    labelled = detection.fit_and_label(clean, SENSOR_KEY, SENSOR_IDS, SENSOR_FOREST).rows.cache()
    pdf = labelled.select("device_id", "event_time", "is_anomaly", *METRICS).toPandas()
    pdf["event_time"] = pdf["event_time"].dt.tz_localize("UTC")
    means = ", ".join(f"avg({m}) AS mean_{m}" for m in METRICS)
    changes = ", ".join(f"mean_{m}, mean_{m} - lag(mean_{m}) OVER w AS {m}_change" for m in METRICS)
    sql = f"""
        WITH m AS (
          SELECT device_id, CAST(date_trunc('month', CAST(timezone('UTC', event_time) AS DATE)) AS DATE) AS month,
                 count(*) AS readings, count(*) FILTER (WHERE is_anomaly) AS anomalies, {means}
          FROM labelled WHERE event_time IS NOT NULL GROUP BY ALL)
        SELECT device_id, month, readings, anomalies, anomalies / readings AS rate,
               lag(month) OVER w AS prev_month, lag(anomalies / readings) OVER w AS prev_rate,
               anomalies / readings - lag(anomalies / readings) OVER w AS rate_change, {changes}
        FROM m WINDOW w AS (PARTITION BY device_id ORDER BY month)"""
    got = reports.device_drift(labelled)
    cols = got.columns
    want = duckdb_rows(small_dir, sql, cols, {"labelled": pdf})
    assert len(want) > 0
    assert spark_rows(got, cols) == want
