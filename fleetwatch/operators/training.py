"""Splitting readings into training and test parts, per device, exactly."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.functions.hashing import long_hash
from fleetwatch.operators.forest import join_per_key, values_at_ranks


def test_size(n: Column, share: float) -> Column:
    """ceil(share * n) in exact decimal arithmetic; a lone reading stays in training."""
    exact = F.ceil(n.cast("decimal(38,0)") * F.lit(Decimal(repr(share)))).cast("bigint")
    return F.when(n <= 1, F.lit(0).cast("bigint")).otherwise(exact)


def train_test_split(
    rows: DataFrame,
    key: str,
    id_cols: list[str],
    counts: DataFrame,
    n_keys: int,
    share: float = 0.2,
    seed: int = 42,
    max_window_rows: int = 1_000_000,
) -> DataFrame:
    """Add ``part`` ('test' or 'train'): exactly ceil(share * n) test rows per device.

    The test rows of a device are those with the smallest seeded hash of
    their id (ties by id).  Devices up to ``max_window_rows`` rows are ranked
    by a window; for larger ones the cut is found by exact rank selection
    over hash histograms, so a hot device is never sorted in one task, and
    only rows sharing the boundary hash value (practically none) are ranked.
    ``counts`` holds ``n`` per key.
    """
    h = long_hash(f"{seed}:split", *id_cols)
    sizes = counts.select(key, "n", test_size(F.col("n"), share).alias("_n_test"))
    tagged = join_per_key(rows.withColumn("_sh", h), sizes, key, n_keys)
    # Devices of ordinary size are ranked by a window (one sort per device).
    by_hash = Window.partitionBy(key).orderBy("_sh", *id_cols)
    ordinary = (
        tagged.where(F.col("n") <= max_window_rows)
        .withColumn("part", F.when(F.row_number().over(by_hash) <= F.col("_n_test"), "test").otherwise("train"))
        .drop("_sh", "n", "_n_test")
    )
    large_sizes = sizes.where(F.col("n") > max_window_rows)
    if large_sizes.isEmpty():
        return ordinary
    tagged = tagged.where(F.col("n") > max_window_rows).drop("n", "_n_test")
    targets = large_sizes.where(F.col("_n_test") > 0).select(key, (F.col("_n_test") - 1).alias("rank"))
    edge = values_at_ranks(tagged.select(key, "_sh"), key, "_sh", targets, n_keys, shift=47)
    edge = edge.select(
        key, F.col("_sh").alias("_edge"), (F.col("rank") + 1 - F.col("below")).alias("_take")
    )
    joined = join_per_key(tagged, edge, key, n_keys, "left")
    clear = joined.where(F.col("_edge").isNull() | (F.col("_sh") != F.col("_edge"))).withColumn(
        "part", F.when(F.col("_sh") < F.col("_edge"), "test").otherwise("train")
    )
    tie_order = Window.partitionBy(key).orderBy(*id_cols)
    ties = joined.where(F.col("_sh") == F.col("_edge")).withColumn(
        "part",
        F.when(F.row_number().over(tie_order) <= F.col("_take"), "test").otherwise("train"),
    )
    return ordinary.unionByName(clear.unionByName(ties).drop("_sh", "_edge", "_take"))
