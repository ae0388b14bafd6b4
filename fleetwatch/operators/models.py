"""The versioned model table.

Layout under a root folder:

* ``versions/model_version=<v>/``: one Parquet row per device of run ``v``;
* ``commits/``: one row per finished run (``model_version``, ``committed_at``,
  ``devices``), appended only after that run's folder is completely written.

Readers take only committed versions, so a run that fails halfway is never
seen, and the previous version of every device stays in use until the new one
is committed.  Versions are microsecond timestamps, above every committed one.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetwatch.operators.forest import BROADCAST_MAX_KEYS

#: A file is read in batches of up to 4,096 rows, which would be hundreds of megabytes of models at a time.
MODELS_PER_FILE = 1000
COMMIT_SCHEMA = "model_version BIGINT, committed_at TIMESTAMP, devices BIGINT"


def _versions_path(root: str) -> str:
    return f"{root.rstrip('/')}/versions"


def _commits_path(root: str) -> str:
    return f"{root.rstrip('/')}/commits"


def committed_versions(spark: SparkSession, root: str) -> DataFrame:
    """Finished runs of the model table (empty when nothing was committed yet)."""
    try:
        return spark.read.schema(COMMIT_SCHEMA).parquet(_commits_path(root))
    except AnalysisException:
        return spark.createDataFrame([], COMMIT_SCHEMA)


def new_version(spark: SparkSession, root: str) -> int:
    """A version number above every committed one."""
    latest = committed_versions(spark, root).agg(F.max("model_version")).first()[0]
    now = time.time_ns() // 1000
    return max(now, (latest or 0) + 1)


def write_version(models: DataFrame, root: str, version: int, beside: dict[str, DataFrame] | None = None) -> int:
    """Write one run's models, then commit the run; returns the device count.

    The version folder is new, so an existing one means a clash and fails
    rather than mixing two runs.  Tables given ``beside`` the models, by name,
    are written before the commit and become valid with it (``read_beside``).
    """
    spark = models.sparkSession
    for name, table in (beside or {}).items():
        table.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{name}/model_version={version}")
    models.write.mode("errorifexists").option("maxRecordsPerFile", MODELS_PER_FILE).parquet(f"{_versions_path(root)}/model_version={version}")
    devices = spark.read.parquet(f"{_versions_path(root)}/model_version={version}").count()
    commit = spark.createDataFrame(
        [(version, None, devices)], COMMIT_SCHEMA
    ).withColumn("committed_at", F.current_timestamp())
    commit.coalesce(1).write.mode("append").parquet(_commits_path(root))
    return devices


def read_models(spark: SparkSession, root: str) -> DataFrame:
    """Every committed model row, with its ``model_version``."""
    versions = _versions_path(root)
    try:
        stored = spark.read.option("basePath", versions).parquet(versions)
    except AnalysisException:
        return None
    stored = stored.withColumn("model_version", F.col("model_version").cast("bigint"))
    done = committed_versions(spark, root).select("model_version")
    return stored.join(F.broadcast(done), "model_version", "left_semi")


def read_beside(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """The rows of table ``name`` that finished runs stored beside their models, with their ``model_version``."""
    path = f"{root.rstrip('/')}/{name}"
    try:
        stored = spark.read.schema(f"{schema}, model_version BIGINT").option("basePath", path).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, model_version BIGINT")
    return stored.join(F.broadcast(committed_versions(spark, root).select("model_version")), "model_version", "left_semi").select(stored.columns)


def latest_models(spark: SparkSession, root: str, key: str = "device_id") -> DataFrame:
    """Each device's model from its latest committed version.

    The latest version per device is found on the two key columns alone, so
    the forests are read once and, unless there are very many, not shuffled.
    """
    models = read_models(spark, root)
    if models is None:
        return None
    newest = models.groupBy(key).agg(F.max("model_version").alias("model_version"))
    stored = committed_versions(spark, root).agg(F.sum("devices")).first()[0] or 0
    if stored <= BROADCAST_MAX_KEYS:
        newest = F.broadcast(newest)
    return models.join(newest, [key, "model_version"], "left_semi")


def choose_versions(choices: DataFrame, root: str, run: int) -> None:
    """Record in ``run`` which version (``current_version``) of its model each device is to use from now on."""
    choices.select("device_id", F.col("current_version").alias("model_version"), F.lit(run).cast("bigint").alias("run")).write.mode("append").parquet(f"{root.rstrip('/')}/choices")


def chosen_models(spark: SparkSession, root: str) -> DataFrame:
    """Each device's model in the version last chosen for it."""
    chosen = spark.read.parquet(f"{root.rstrip('/')}/choices").groupBy("device_id").agg(F.max_by("model_version", "run").alias("model_version"))
    return read_models(spark, root).join(chosen, ["device_id", "model_version"], "left_semi")


def replaced_versions(spark: SparkSession, root: str, key: str = "device_id") -> DataFrame:
    """Per device: its current committed version and the one it replaced (null if none).

    Works on the key and version columns only, never on the stored forests.
    """
    models = read_models(spark, root)
    if models is None:
        return None
    versions = models.select(key, "model_version")
    current = versions.groupBy(key).agg(F.max("model_version").alias("model_version"))
    earlier = (
        versions.join(current.withColumnRenamed("model_version", "_current"), key)
        .where(F.col("model_version") < F.col("_current"))
        .groupBy(key)
        .agg(F.max("model_version").alias("replaced_version"))
    )
    return current.join(earlier, key, "left")


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Rows holding the greatest ``order_col`` of their key (one per key)."""
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
