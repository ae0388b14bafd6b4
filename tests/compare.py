"""Multiset comparison of query results from Spark and DuckDB."""

import datetime as dt
import math

import duckdb

TABLES = ("sensor_messages", "vitals_feed", "mqtt_packets", "device_registry", "patients", "consumer_commits", "metric_catalog")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def duckdb_rows(data_dir, sql, columns, extra=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    for name, df in (extra or {}).items():
        con.register(name, df)
    rel = con.sql(sql)
    cols = rel.columns
    got = rel.fetchall()
    index = [cols.index(c) for c in columns]
    return rows_of([tuple(r[i] for i in index) for r in got])


def spark_rows(df, columns):
    return rows_of([tuple(r[c] for c in columns) for r in df.select(*columns).collect()])
