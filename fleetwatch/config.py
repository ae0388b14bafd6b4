"""Session-level settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Tuning we recommend for the jobs; the caller's session may already set them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Forest fitting and scoring are CPU-heavy per row; do not let AQE glue
    # many such partitions into one task.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the SparkContext's checkpoint directory, or else from the
    ``spark.checkpoint.dir`` setting (which is then applied to the context).
    Jobs that cut lineage or need scratch tables fail loudly when neither is
    set, rather than falling back to a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir (a folder every executor can reach) "
            "before running fleetwatch jobs"
        )
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark)}/fleetwatch/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` once to a Parquet table in the shared checkpoint folder.

    Used where an expensive stage (decoding and deduplication, forest
    fitting or scoring) feeds more than one downstream job, so it runs once;
    the table survives the loss of any executor.  (An RDD checkpoint of an
    uncached plan would compute it twice.)
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
