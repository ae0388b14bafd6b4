"""Anomaly detection jobs: fit per-device forests, score, threshold, label, store.

Every job takes DataFrames (and, where it stores models or alerts, a folder)
and returns a DataFrame.  The heavy inputs are materialized once with a
reliable checkpoint because each feeds several Spark jobs (counting, sampling,
scoring and threshold selection).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.config import materialize
from fleetwatch.functions.readings import METRICS
from fleetwatch.operators import models as model_table
from fleetwatch.operators import reports
from fleetwatch.operators.forest import (
    ForestParams,
    device_counts,
    thresholds_of,
    fit_own_models,
    join_per_key,
    label_rows,
    prediction_of,
    score_own_rows,
    score_rows,
    usable_rows,
)
from fleetwatch.operators.readings import LOG_POSITION, READING_COLUMNS
from fleetwatch.operators.training import test_size, train_test_split

SENSOR_FOREST = ForestParams(features=METRICS)
VITAL_FEATURES = ("heart_rate", "systolic", "diastolic", "temperature")
VITAL_FOREST = ForestParams(features=VITAL_FEATURES)
VITAL_IDS = ["device_id", "measured_at"]
VITAL_COLUMNS = [*VITAL_IDS, *VITAL_FEATURES]

SENSOR_KEY = "device_id"
SENSOR_IDS = list(LOG_POSITION)
LABELLED_COLUMNS = [*LOG_POSITION, *READING_COLUMNS, "is_anomaly"]


@dataclass
class Labelled:
    """Outputs of fitting and labelling the same rows."""

    rows: DataFrame  # input rows with path_total, score, threshold, is_anomaly
    thresholds: DataFrame  # key, n, threshold
    n_keys: int


def fit_and_label(rows: DataFrame, key: str, id_cols: list[str], params: ForestParams) -> Labelled:
    """Fit each device's forest on all its rows and label those same rows.

    ``rows`` should already be materialized usable rows.
    """
    counts = device_counts(rows, key)
    n_keys = counts.count()
    scored = materialize(score_own_rows(rows, key, id_cols, params, counts, n_keys))
    return Labelled(label_rows(scored), thresholds_of(scored, key), n_keys)


def detect_anomalies(clean: DataFrame, params: ForestParams = SENSOR_FOREST) -> DataFrame:
    """Label every clean reading as unusual (or not) for its own device."""
    clean = materialize(clean.select(*LOG_POSITION, *READING_COLUMNS))
    out = fit_and_label(clean, SENSOR_KEY, SENSOR_IDS, params)
    return out.rows.select(*LABELLED_COLUMNS)


def label_anomalies(clean: DataFrame, params: ForestParams = SENSOR_FOREST) -> DataFrame:
    """Every clean reading with its score, its device's threshold and both label forms.

    ``prediction`` is -1 for a reading scored above its device's threshold and
    +1 otherwise; ``is_anomaly`` is the same label as a boolean.
    """
    clean = materialize(clean.select(*LOG_POSITION, *READING_COLUMNS))
    out = fit_and_label(clean, SENSOR_KEY, SENSOR_IDS, params)
    return out.rows.select(
        *LOG_POSITION,
        SENSOR_KEY,
        "score",
        "threshold",
        prediction_of(F.col("is_anomaly")).alias("prediction"),
        "is_anomaly",
    )


def alert_episodes(clean: DataFrame, gap_seconds: int = 3600, params: ForestParams = SENSOR_FOREST) -> DataFrame:
    """Each device's unusual readings merged into episodes at most ``gap_seconds`` apart, with their peaks."""
    clean = materialize(clean.select(*LOG_POSITION, *READING_COLUMNS))
    out = fit_and_label(clean, SENSOR_KEY, SENSOR_IDS, params)
    return reports.alert_episodes(out.rows, gap_seconds)


def anomaly_score(clean: DataFrame, params: ForestParams = SENSOR_FOREST) -> DataFrame:
    """Every clean reading's isolation score under its own device's forest."""
    clean = materialize(clean.select(*LOG_POSITION, *READING_COLUMNS))
    counts = device_counts(clean, SENSOR_KEY)
    scored = score_own_rows(clean, SENSOR_KEY, SENSOR_IDS, params, counts, counts.count())
    return scored.select(*LOG_POSITION, SENSOR_KEY, "score")


def contamination_threshold(clean: DataFrame, contamination: float = 0.1) -> DataFrame:
    """Per device: n, the interpolated (1 - contamination) score quantile, and rows above it."""
    params = ForestParams(features=METRICS, contamination=contamination)
    clean = materialize(clean.select(*LOG_POSITION, *READING_COLUMNS))
    out = fit_and_label(clean, SENSOR_KEY, SENSOR_IDS, params)
    above = out.rows.groupBy(SENSOR_KEY).agg(
        F.count_if(F.col("is_anomaly")).alias("above")
    )
    return out.thresholds.join(above, SENSOR_KEY).select(SENSOR_KEY, "n", "threshold", "above")


def split_readings(clean: DataFrame, share: float = 0.2, seed: int = 42, stored: bool = False) -> DataFrame:
    """Clean readings with ``part`` test/train: exactly ceil(share * n) test rows per device.

    ``stored`` says that ``clean`` reads a written table, which needs no second copy.
    """
    clean = clean if stored else materialize(clean)
    counts = device_counts(clean, SENSOR_KEY)
    n_keys = counts.count()
    return train_test_split(clean, SENSOR_KEY, SENSOR_IDS, counts, n_keys, share, seed)


def fitted_models(
    train: DataFrame, key: str = SENSOR_KEY, id_cols: list[str] = SENSOR_IDS, params: ForestParams = SENSOR_FOREST, stored: bool = False
) -> DataFrame:
    """One complete model per device of ``train``, not yet stored anywhere."""
    train = train if stored else materialize(train)
    counts = device_counts(train, key)
    n_keys = counts.count()
    # Each ordinary device is fitted and thresholded in one grouped task, so
    # neither its rows' scores nor a second copy of its forest are produced.
    return fit_own_models(train, key, id_cols, params, counts, n_keys).drop("short_sample")


def fit_device_models(
    train: DataFrame,
    model_root: str,
    key: str = SENSOR_KEY,
    id_cols: list[str] = SENSOR_IDS,
    params: ForestParams = SENSOR_FOREST,
    stored: bool = False,
    beside: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Fit one forest per device on ``train``, store it as a new committed version.

    The threshold of each model is the interpolated (1 - contamination)
    quantile of the scores of its own training rows.  Returns the stored
    rows' summary: key, model_version, n_train, sample_size, contamination,
    threshold.  ``stored`` says that ``train`` reads a written table, which
    needs no second copy.  Tables ``beside`` the models become valid with them.
    """
    spark = train.sparkSession
    complete = fitted_models(train, key, id_cols, params, stored)
    version = model_table.new_version(spark, model_root)
    model_table.write_version(complete, model_root, version, beside)
    models = model_table.read_models(spark, model_root).where(F.col("model_version") == version)
    return models.select(
        key, "model_version", "n_train", "sample_size", "contamination", "threshold"
    )


def predict_with_models(
    rows: DataFrame,
    model_root: str,
    key: str = SENSOR_KEY,
    id_cols: list[str] = SENSOR_IDS,
    params: ForestParams = SENSOR_FOREST,
) -> DataFrame:
    """Label rows with their device's latest committed model; null without a model."""
    models = model_table.latest_models(rows.sparkSession, model_root, key)
    return label_with_models(rows, models, key, id_cols, params)


def label_with_models(
    rows: DataFrame, models: DataFrame | None, key: str = SENSOR_KEY, id_cols: list[str] = SENSOR_IDS, params: ForestParams = SENSOR_FOREST
) -> DataFrame:
    """Label rows with the given ``models``, at most one per ``key``; null without a model."""
    rows = materialize(rows)
    counts = device_counts(rows, key)
    n_keys = counts.count()
    if models is None:
        return rows.withColumn("is_anomaly", F.lit(None).cast("boolean"))
    scored = score_rows(rows, models, key, id_cols, params, counts)
    # Only the thresholds of the devices at hand are copied, so their number is that of ``counts``.
    thresholds = join_per_key(models.select(key, "threshold"), counts.select(key), key, n_keys)
    labelled = join_per_key(scored, thresholds, key, n_keys, "left")
    return labelled.withColumn("is_anomaly", F.col("score") > F.col("threshold")).select(
        *rows.columns, "is_anomaly"
    )


def split_and_fit(
    clean: DataFrame, model_root: str, share: float = 0.2, params: ForestParams = SENSOR_FOREST
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split each device's readings, fit on the train part, store the models.

    Returns (split rows, per-device split sizes, stored model summary).
    """
    split = materialize(split_readings(clean, share, params.seed))
    sizes = split.groupBy(SENSOR_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("part") == "train").alias("n_train"),
        F.count_if(F.col("part") == "test").alias("n_test"),
    )
    train = split.where(F.col("part") == "train").drop("part")
    stored = fit_device_models(train, model_root, params=params, stored=True)
    return split, sizes, stored


def retrain_report(clean: DataFrame, model_root: str, share: float = 0.2) -> DataFrame:
    """Split, fit and store; one row per device with its sizes, version and threshold."""
    _, sizes, stored = split_and_fit(clean, model_root, share)
    return sizes.join(stored.select(SENSOR_KEY, "model_version", "threshold"), SENSOR_KEY, "left").select(
        SENSOR_KEY, "model_version", "n_rows", "n_train", "n_test", "threshold"
    )


def holdout_evaluation(clean: DataFrame, model_root: str, share: float = 0.2) -> DataFrame:
    """Per device: how many held-out readings the freshly trained model flags."""
    split, sizes, stored = split_and_fit(clean, model_root, share)
    test = split.where(F.col("part") == "test").drop("part")
    stored.count()
    # The version just committed is the latest one of every trained device.
    labelled = predict_with_models(test, model_root)
    flagged = labelled.groupBy(SENSOR_KEY).agg(F.count_if(F.col("is_anomaly")).alias("flagged_test"))
    out = sizes.join(flagged, SENSOR_KEY, "left").select(
        SENSOR_KEY,
        "n_train",
        "n_test",
        F.coalesce(F.col("flagged_test"), F.lit(0)).cast("bigint").alias("flagged_test"),
    )
    rate = F.when(F.col("n_test") > 0, F.col("flagged_test") / F.col("n_test"))
    return out.withColumn("flag_rate", rate)


def labelled_vitals(vitals: DataFrame) -> DataFrame:
    """The tracker rows that can be labelled: those with a device, a time and four finite vitals."""
    return usable_rows(vitals.select(*VITAL_COLUMNS), "device_id", VITAL_FEATURES).where(F.col("measured_at").isNotNull())


def detect_vital_anomalies(vitals: DataFrame, params: ForestParams = VITAL_FOREST) -> DataFrame:
    """Flag deduplicated tracker rows unusual for their own device on four vitals."""
    out = fit_and_label(materialize(labelled_vitals(vitals)), "device_id", VITAL_IDS, params)
    return out.rows.select(*VITAL_COLUMNS, "is_anomaly")


__all__ = [
    "SENSOR_FOREST",
    "VITAL_FOREST",
    "detect_anomalies",
    "label_anomalies",
    "anomaly_score",
    "contamination_threshold",
    "split_readings",
    "fit_device_models",
    "predict_with_models",
    "retrain_report",
    "holdout_evaluation",
    "detect_vital_anomalies",
    "test_size",
]
