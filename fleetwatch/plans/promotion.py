"""New models go into use only where they do no worse than the ones they would replace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import materialize
from fleetwatch.operators import models as model_table
from fleetwatch.plans import detection


def train_version(train: DataFrame, root: str) -> int:
    """Fit and store one model per device of the written table ``train``; returns their version."""
    detection.fit_device_models(train, root, stored=True)
    return model_table.committed_versions(train.sparkSession, root).agg(F.max("model_version")).first()[0]


def promote(test: DataFrame, root: str, old: int, new: int) -> DataFrame:
    """Try each device's model of version ``new`` against that of version ``old`` on the readings ``test``, and record the choice.

    A good model flags about its contamination, a tenth of all readings. The new one is promoted unless the old
    one comes strictly nearer to that. ``model_table.chosen_models`` then loads the versions chosen.
    """
    spark, test = test.sparkSession, materialize(test, "test")
    models = model_table.read_models(spark, root)

    def flagged(version: int, name: str) -> DataFrame:
        labelled = detection.label_with_models(test, models.where(F.col("model_version") == version))
        return labelled.groupBy("device_id").agg(F.count_if("is_anomaly").alias(name))

    trained = lambda version, name: models.where(F.col("model_version") == version).select("device_id", F.col("model_version").alias(name))
    tenths = lambda column: F.abs(10 * F.col(column) - F.col("n_test"))
    count = lambda column: F.coalesce(column, F.lit(0)).alias(column)
    devices = trained(new, "new_version").join(trained(old, "old_version"), "device_id", "left")
    sizes = test.groupBy("device_id").agg(F.count("*").alias("n_test"))
    for counts in (sizes, flagged(old, "old_flagged"), flagged(new, "new_flagged")):
        devices = devices.join(counts, "device_id", "left")
    report = devices.select(
        "device_id", count("n_test"), "old_version", "new_version",
        F.when(F.col("old_version").isNotNull(), F.coalesce("old_flagged", F.lit(0))).alias("old_flagged"), count("new_flagged"),
    ).withColumn("promoted", F.coalesce(tenths("old_flagged") >= tenths("new_flagged"), F.lit(True)))
    report = materialize(report.withColumn("current_version", F.when(F.col("promoted"), F.col("new_version")).otherwise(F.col("old_version"))), "choices")
    model_table.choose_versions(report, root, new)
    return report
