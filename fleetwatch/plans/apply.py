"""Applying a user's pandas function to each device's readings.

``per_device_apply`` is the grouped-map pattern: Spark shuffles the rows by
device and calls the function once per group.  A device's rows must then fit
in one Python worker, so the function may ask for bounded groups: with
``rows_per_group`` set, a device with more rows is split by a seeded hash of
the row into several groups of about that size, each passed on its own.
That is exact for functions that work row by row or whose per-group results
are combined afterwards (counts, sums, extremes).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch.config import materialize
from fleetwatch.functions.hashing import long_hash
from fleetwatch.operators.forest import join_per_key


def per_device_apply(
    rows: DataFrame,
    key: str,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str | None = None,
    rows_per_group: int | None = None,
    id_cols: list[str] | None = None,
) -> DataFrame:
    """Call ``fn`` on all rows of each device and gather the results.

    A function that treats each row by itself may be given ``rows_per_group``: devices with more
    rows than that are then split, so that none has to fit in one task.
    ``fn`` may carry ``fn.schema`` instead of an explicit ``schema``.
    Timestamps reach ``fn`` as pandas timestamps.
    """
    schema = schema or getattr(fn, "schema")
    if rows_per_group is None:
        return rows.groupBy(key).applyInPandas(fn, schema)
    rows = materialize(rows)
    counts = materialize(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
    n_keys = counts.count()
    salts = counts.select(key, F.greatest(F.lit(1), F.ceil(F.col("_n") / rows_per_group)).alias("_salts"))
    ids = id_cols or [c for c in rows.columns if c != key]
    salted = join_per_key(rows, salts, key, n_keys).withColumn(
        "_salt", F.pmod(long_hash("apply", *ids), F.col("_salts"))
    )
    cols = rows.columns
    return salted.groupBy(key, "_salt").applyInPandas(lambda pdf: fn(pdf[cols]), schema)


def _dew_point(pdf: pd.DataFrame) -> pd.DataFrame:
    """Dew point (°C) of each reading from temperature and relative humidity (Magnus formula)."""
    # Magnus coefficients over water (Alduchov and Eskridge, 1996).
    b, c = 17.625, 243.04
    t = pdf["temperature"].to_numpy(dtype=np.float64)
    rh = np.clip(pdf["humidity"].to_numpy(dtype=np.float64), 1e-6, None)
    gamma = np.log(rh / 100.0) + b * t / (c + t)
    out = pdf[["topic", "kafka_partition", "log_offset", "device_id"]].copy()
    out["dew_point"] = c * gamma / (b - gamma)
    return out


def reading_dew_point(pdf: pd.DataFrame) -> pd.DataFrame:
    return _dew_point(pdf)


reading_dew_point.schema = (
    "topic string, kafka_partition int, log_offset bigint, device_id int, dew_point double"
)
