"""Batch readers for the raw tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "sensor_messages",
    "vitals_feed",
    "mqtt_packets",
    "device_registry",
    "patients",
    "consumer_commits",
    "metric_catalog",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


#: Tables whose rows are readings or messages (the others are small dimensions).
FACT_TABLES = frozenset({"sensor_messages", "vitals_feed", "mqtt_packets"})


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool | None = None) -> DataFrame:
    """Read one raw table from ``data_dir``; column pruning and filters reach the scan.

    A fact table stored as very few files and row groups arrives in fewer
    splits than the cluster has cores; with ``spread`` (the default for fact
    tables) it is then redistributed round-robin once, so decoding does not
    run in a single task.  Large tables arrive in many splits and are read as
    they are; filters and column pruning still reach the scan.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    spread = name in FACT_TABLES if spread is None else spread
    cores = spark.sparkContext.defaultParallelism
    if spread and df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df


def register_tables(spark: SparkSession, data_dir: str, names=RAW_TABLES) -> None:
    """Expose the raw tables as temporary views for SQL users."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
