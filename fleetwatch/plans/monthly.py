"""Personal models that are refitted every month on all of a person's trackers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import materialize
from fleetwatch.functions.timeparts import utc_date
from fleetwatch.operators import models as model_table
from fleetwatch.plans import detection

#: Key of a model: the person and the first day of the month it is for.
PERSON_MONTH = "person_month"


def personal_vital_alerts(vitals: DataFrame, registry: DataFrame, root: str) -> DataFrame:
    """Label each person's vitals by a forest fitted on all they measured before that UTC month, on any of their trackers.

    ``n_train`` is the number of rows behind the model; without any, ``is_anomaly`` is null. Models are stored
    under ``root``/models, one per person and month with rows to label, and the flagged rows under ``root``/alerts.
    """
    spark = vitals.sparkSession
    month = F.trunc(utc_date(F.col("measured_at")), "month")
    owners = registry.where("user_id is not null").select("device_id", "user_id")
    rows = materialize(
        detection.labelled_vitals(vitals).join(owners, "device_id").withColumn("month", month)
        .withColumn(PERSON_MONTH, F.concat_ws(" ", F.col("user_id").cast("string"), F.col("month").cast("string"))), "vitals",
    )
    months = rows.select("user_id", F.col("month").alias("of"), F.col(PERSON_MONTH).alias("key")).distinct()
    earlier = rows.drop(PERSON_MONTH).join(months, "user_id").where("month < of").select(F.col("key").alias(PERSON_MONTH), *detection.VITAL_COLUMNS)
    forest = (PERSON_MONTH, detection.VITAL_IDS, detection.VITAL_FOREST)
    detection.fit_device_models(earlier, f"{root}/models", *forest)
    models = model_table.latest_models(spark, f"{root}/models", PERSON_MONTH)
    labelled = detection.label_with_models(rows, models, *forest)
    labelled = labelled.join(models.select(PERSON_MONTH, "n_train"), PERSON_MONTH, "left").select(
        "user_id", *detection.VITAL_COLUMNS, "month", F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"), "is_anomaly"
    )
    labelled = materialize(labelled, "labelled")
    labelled.where("is_anomaly").write.mode("errorifexists").partitionBy("month").parquet(f"{root}/alerts")
    return labelled
