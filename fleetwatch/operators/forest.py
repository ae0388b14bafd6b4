"""Per-device Isolation Forests as Spark jobs.

The work is split so that no step holds more than a bounded number of one
device's rows in a Python worker, however skewed the fleet is:

1. ``device_counts``: rows per device (a partial aggregation).
2. ``fit_forests``: each row gets a seeded hash, and each tree a drawn point; a
   tree takes the ``max_samples`` rows whose hashes follow its point.  Of a
   device above ``n_trees * max_samples`` rows, only rows within a short way
   after a point are kept, long enough for every tree (in all but very rare
   cases, which are detected and refitted with a longer one).  One grouped
   task per device orders them by hash and grows the forest.
3. ``score_rows``: rows are grouped by ``(device, salt)``, where large devices
   are split into several salts and their model is copied to each salt; a
   ``cogroup`` walks the trees for every row.
4. ``device_thresholds``: the exact ``1 - contamination`` quantile of each
   device's scores, found with two partially aggregated histograms of the
   integer path totals instead of sorting a device's rows in one task.
5. ``label_rows``: ``score > threshold``.

Per-device tables (counts, models, thresholds) are joined to row tables by
broadcast only when the number of devices is below ``BROADCAST_MAX_KEYS``;
otherwise a shuffle join is used and adaptive execution splits skewed keys.

Grouped functions take and return Arrow tables: with many small devices, turning
each one's columns into pandas and back would take as long as its forest.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch.config import materialize
from fleetwatch.functions.forest import average_path_length, grow_forest, packed, path_totals, unpacked
from fleetwatch.functions.hashing import long_hash, unit_hash

#: Per-device tables with at most this many rows are broadcast to row tables.
BROADCAST_MAX_KEYS = 2_000_000
#: Devices per partition of a stage that holds their models: a model takes up to 0.2 MB.
KEYS_PER_PARTITION = 500
#: Columns that hold a model's forest.
FOREST_PARTS = ("feature", "value", "path", "roots")


@dataclass(frozen=True)
class ForestParams:
    """Isolation Forest settings shared by fitting, scoring and thresholds."""

    features: tuple[str, ...]
    n_trees: int = 100
    max_samples: int = 256
    seed: int = 42
    contamination: float = 0.1
    #: Rows per scoring task; larger devices are split into several salts.
    rows_per_group: int = 1_000_000
    #: Devices with at most this many rows fit and score their own rows in one
    #: grouped task, so their forest never leaves it.
    fused_max_rows: int = 200_000
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def sample_cap(self) -> int:
        """Rows a forest can use at most: every tree a disjoint subsample.  Larger devices are thinned out first."""
        return self.n_trees * self.max_samples


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, n_keys: int, how: str = "inner"):
    """Join a per-device table onto a row table, broadcasting it only when bounded."""
    if n_keys <= BROADCAST_MAX_KEYS:
        per_key = F.broadcast(per_key)
    return rows.join(per_key, key, how)


def python_partitions(spark, n_keys: int = 0) -> int:
    """Partitions for a CPU-heavy grouped stage over ``n_keys`` devices.

    An explicit count keeps adaptive execution from merging small but
    expensive partitions into a few tasks.  It grows with the devices, so that
    a task's models, and those of the file it writes, fit in memory together.
    """
    least = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return max(least, -(-n_keys // KEYS_PER_PARTITION))


def device_counts(rows: DataFrame, key: str) -> DataFrame:
    """Rows per device, materialized: it is small and read several times."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return materialize(counts)


def _spark_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def _arrow_safe(df: DataFrame, cols: list[str]) -> tuple[list[Column], dict[str, T.DataType]]:
    """Timestamps travel to Python as epoch microseconds, which are also what their hashes are taken of."""
    out, restored = [], {}
    for c in cols:
        dt = _spark_type(df, c)
        if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
            out.append(F.unix_micros(F.col(c).cast("timestamp")).alias(c))
            restored[c] = dt
        else:
            out.append(F.col(c))
    return out, restored


def _restore(df: DataFrame, restored: dict[str, T.DataType]) -> DataFrame:
    for c, dt in restored.items():
        df = df.withColumn(c, F.timestamp_micros(F.col(c)).cast(dt))
    return df


def model_schema(key: str, key_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField(key, key_type),
            T.StructField("n_train", T.LongType()),
            T.StructField("sample_size", T.IntegerType()),
            T.StructField("depth", T.IntegerType()),
            T.StructField("n_trees", T.IntegerType()),
            T.StructField("seed", T.LongType()),
            T.StructField("contamination", T.DoubleType()),
            T.StructField("c_norm", T.DoubleType()),
            T.StructField("features", T.ArrayType(T.StringType())),
            T.StructField("feature", T.BinaryType()),
            T.StructField("value", T.BinaryType()),
            T.StructField("path", T.BinaryType()),
            T.StructField("roots", T.ArrayType(T.IntegerType())),
            T.StructField("short_sample", T.BooleanType()),
        ]
    )


def _model_row(key: str, rows: pa.Table, n: int, psi: int, depth: int, forest, params: ForestParams, **others: pa.Array) -> pa.Table:
    """One stored model as a row: its sizes, parameters and packed nodes, and ``others``; the key is that of ``rows``."""
    parts = packed(forest)
    return pa.table(
        {
            key: rows[key].slice(0, 1),
            "n_train": pa.array([n], pa.int64()),
            "sample_size": pa.array([psi], pa.int32()),
            "depth": pa.array([depth], pa.int32()),
            "n_trees": pa.array([params.n_trees], pa.int32()),
            "seed": pa.array([params.seed], pa.int64()),
            "contamination": pa.array([params.contamination], pa.float64()),
            "c_norm": pa.array([_c_norm(psi)], pa.float64()),
            "features": pa.array([list(params.features)], pa.list_(pa.string())),
            **{name: pa.array([parts[name]], pa.binary()) for name in ("feature", "value", "path")},
            "roots": pa.array([parts["roots"]], pa.list_(pa.int32())),
            **others,
        }
    )


def _c_norm(psi: int) -> float:
    return float(average_path_length(np.array([psi]))[0])


def _matrix(rows: pa.Table, features) -> np.ndarray:
    """The feature columns as one array, a line per row."""
    return np.column_stack([rows[f].to_numpy().astype(np.float64, copy=False) for f in features])


def _same(value, n: int, kind: pa.DataType) -> pa.Array:
    """A column of ``n`` times the same value."""
    return pa.repeat(pa.scalar(value, kind), n)


def _tree_points(params: ForestParams) -> np.ndarray:
    """The point in [0, 1) of each tree, after which its rows' hashes follow."""
    return np.random.default_rng([params.seed, 1]).random(params.n_trees)


def _grow(rows: pa.Table, n: int, id_cols: list[str], params: ForestParams, reach: float = 1.0):
    """Grow the forest of a device with ``n`` rows: ``(psi, depth, forest, short)``.

    ``rows`` has those up to ``reach`` after each tree's point; ``short`` tells that a tree needed more.
    """
    h = rows["_h"].to_numpy()
    order = np.argsort(h, kind="stable")
    h = h[order]
    if (h[1:] == h[:-1]).any():
        # Equal hashes are very rare; only then do the ids decide.
        order = pc.sort_indices(rows, [(c, "ascending") for c in ("_h", *id_cols)]).to_numpy()
    X = _matrix(rows, params.features)[order]
    start, short = None, False
    if n > params.sample_cap:
        points = _tree_points(params)
        start = np.searchsorted(h, points)
        last = h[(start + params.max_samples - 1) % len(h)]
        short = reach < 1.0 and (len(h) < params.max_samples or bool(((last - points) % 1.0 >= reach).any()))
    return *grow_forest(X, params.n_trees, params.max_samples, params.seed, start), short


def _fit_function(key: str, id_cols: list[str], params: ForestParams):
    def fit(rows: pa.Table) -> pa.Table:
        n = rows["n"][0].as_py()
        psi, depth, forest, short = _grow(rows, n, id_cols, params, rows["_reach"][0].as_py())
        return _model_row(key, rows, n, psi, depth, forest, params, short_sample=pa.array([short]))

    return fit


def _candidates(rows: DataFrame, counts: DataFrame, key: str, id_cols, params, n_keys, slack):
    """Rows whose sampling hash soon follows a tree's point, with the device's n; all rows of smaller devices."""
    m = float(params.max_samples)
    reach = F.when(F.col("n") <= params.sample_cap, 1.0).otherwise(
        F.least(F.lit(1.0), F.lit(slack * (m + 10.0 * m**0.5 + 100.0)) / F.col("n"))
    )
    reaches = counts.select(key, "n", reach.alias("_reach"))
    h = unit_hash(f"{params.seed}:sample", *id_cols)
    others = [c for c in id_cols if c != key]
    tagged = rows.select(key, *others, *params.features, h.alias("_h"))
    after = F.array_min(F.array(*[F.pmod(F.col("_h") - F.lit(float(p)), F.lit(1.0)) for p in _tree_points(params)]))
    return join_per_key(tagged, reaches, key, n_keys).where((F.col("_reach") >= 1.0) | (after < F.col("_reach")))


def fit_forests(
    rows: DataFrame,
    key: str,
    id_cols: list[str],
    params: ForestParams,
    counts: DataFrame | None = None,
) -> DataFrame:
    """One forest per device, fitted on a bounded hash sample of its rows.

    ``rows`` must hold only usable rows (finite features).  Returns the
    materialized model table (one row per device, see ``model_schema``).
    """
    counts = counts if counts is not None else device_counts(rows, key)
    n_keys = counts.count()
    schema = model_schema(key, _spark_type(rows, key))
    safe_ids, _ = _arrow_safe(rows, [c for c in id_cols if c != key])
    prepared = rows.select(key, *safe_ids, *params.features)
    fit = _fit_function(key, id_cols, params)

    def fitted(slack: float, source: DataFrame, source_counts: DataFrame):
        cand = _candidates(source, source_counts, key, id_cols, params, n_keys, slack)
        cand = cand.repartition(python_partitions(rows.sparkSession, n_keys), key)
        return cand.groupBy(key).applyInArrow(fit, schema)

    models = materialize(fitted(1.0, prepared, counts))
    slack = 1.0
    while True:
        short = models.where("short_sample").select(key)
        if short.isEmpty():
            return models
        # Fewer rows than a tree needs followed its point (a very rare tail
        # event): refit only those devices with a longer reach.
        slack *= 2.0
        redo_counts = counts.join(short, key, "left_semi")
        redo_rows = join_per_key(prepared, short, key, short.count(), "left_semi")
        refit = fitted(slack, redo_rows, redo_counts)
        models = materialize(models.join(short, key, "left_anti").unionByName(refit))


def _score_function(features: list[str], out_cols: list[str]):
    def score(rows: pa.Table, model: pa.Table) -> pa.Table:
        n, totals, c_norm, n_trees = rows.num_rows, None, None, None
        if model.num_rows and n:
            forest = unpacked(*[model[part][0].as_py() for part in FOREST_PARTS])
            totals = path_totals(_matrix(rows, features), forest, model["depth"][0].as_py())
            c_norm, n_trees = model["c_norm"][0].as_py(), model["n_trees"][0].as_py()
        return _with_columns(
            rows.select(out_cols),
            path_total=_same(None, n, pa.int64()) if totals is None else pa.array(totals),
            c_norm=_same(c_norm, n, pa.float64()),
            n_trees=_same(n_trees, n, pa.int32()),
        )

    return score


def _with_columns(rows: pa.Table, **columns: pa.Array) -> pa.Table:
    for name, column in columns.items():
        rows = rows.append_column(name, column)
    return rows


def score_expr(path_total: Column, c_norm: Column, n_trees: Column) -> Column:
    """2 ** (-mean path length / c(sample size)); 0.5 when the sample had one row."""
    mean_path = path_total.cast("double") / (n_trees.cast("double") * 1e6)
    return F.when(path_total.isNull(), F.lit(None).cast("double")).when(
        c_norm == 0.0, F.lit(0.5)
    ).otherwise(F.pow(F.lit(2.0), -mean_path / c_norm))


def score_rows(
    rows: DataFrame,
    models: DataFrame,
    key: str,
    id_cols: list[str],
    params: ForestParams,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Every row of ``rows`` with ``path_total``, ``c_norm``, ``n_trees`` and ``score``.

    Rows of a device without a model get nulls.  All columns of ``rows`` are
    kept; the trees are walked once per row in vectorized NumPy.
    """
    counts = counts if counts is not None else device_counts(rows, key)
    n_keys = counts.count()
    salts = counts.select(
        key, F.greatest(F.lit(1), F.ceil(F.col("n") / params.rows_per_group)).alias("_salts")
    )
    cols = rows.columns
    safe_cols, restored = _arrow_safe(rows, cols)
    salt = F.pmod(long_hash(f"{params.seed}:salt", *id_cols), F.col("_salts")).cast("int")
    left = join_per_key(rows.select(*safe_cols), salts, key, n_keys).withColumn("_salt", salt)
    right = join_per_key(models, salts, key, n_keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), (F.col("_salts") - 1).cast("int")))
    )
    right = right.select(key, "_salt", "n_trees", "depth", "c_norm", *FOREST_PARTS)

    out_fields = [
        T.StructField(c, T.LongType() if c in restored else _spark_type(rows, c)) for c in cols
    ]
    out_schema = T.StructType(
        out_fields
        + [
            T.StructField("path_total", T.LongType()),
            T.StructField("c_norm", T.DoubleType()),
            T.StructField("n_trees", T.IntegerType()),
        ]
    )
    fn = _score_function(list(params.features), cols)
    n_parts = python_partitions(rows.sparkSession, n_keys)
    left = left.repartition(n_parts, key, "_salt")
    right = right.repartition(n_parts, key, "_salt")
    scored = (
        left.groupBy(key, "_salt")
        .cogroup(right.groupBy(key, "_salt"))
        .applyInArrow(fn, out_schema)
    )
    scored = _restore(scored, restored)
    return scored.withColumn("score", score_expr(F.col("path_total"), F.col("c_norm"), F.col("n_trees")))


def _rank_ends(n: int, contamination: float) -> tuple[int, int]:
    """Ascending ranks of the path totals at the (1 - contamination) score quantile's two ends."""
    k = int((Decimal(n - 1) * Decimal(repr(1.0 - contamination))).to_integral_value(rounding="ROUND_FLOOR"))
    lo = n - 1 - k
    return lo, (lo - 1 if k < n - 1 else lo)


def _grown_and_scored(rows: pa.Table, id_cols: list[str], params: ForestParams):
    """Grow a device's forest from all its rows and score them: (psi, depth, forest, path totals, quantile ends).

    The whole device is here, so the ends of its exact quantile come for free.
    """
    n = rows.num_rows
    psi, depth, forest, _ = _grow(rows, n, id_cols, params)
    totals = path_totals(_matrix(rows, params.features), forest, depth)
    lo, hi = _rank_ends(n, params.contamination)
    ordered = np.sort(totals)
    return psi, depth, forest, totals, {"_n": n, "_lo": int(ordered[lo]), "_hi": int(ordered[hi])}


def _fused_function(id_cols: list[str], params: ForestParams, cols: list[str]):
    def run(rows: pa.Table) -> pa.Table:
        n = rows.num_rows
        psi, _, _, totals, ends = _grown_and_scored(rows, id_cols, params)
        return _with_columns(
            rows.select(cols),
            path_total=pa.array(totals),
            c_norm=_same(_c_norm(psi), n, pa.float64()),
            n_trees=_same(params.n_trees, n, pa.int32()),
            **{name: _same(end, n, pa.int64()) for name, end in ends.items()},
        )

    return run


def _fused_fit_function(key: str, id_cols: list[str], params: ForestParams):
    """Grow a device's forest from all its rows, score them, and return the model with its quantile ends."""

    def run(rows: pa.Table) -> pa.Table:
        psi, depth, forest, _, ends = _grown_and_scored(rows, id_cols, params)
        others = {name: pa.array([end], pa.int64()) for name, end in ends.items()}
        return _model_row(key, rows, rows.num_rows, psi, depth, forest, params, short_sample=pa.array([False]), **others)

    return run


def fit_own_models(
    rows: DataFrame,
    key: str,
    id_cols: list[str],
    params: ForestParams,
    counts: DataFrame,
    n_keys: int,
) -> DataFrame:
    """One model per device with its threshold from the scores of its own rows.

    Devices up to ``fused_max_rows`` rows are grouped once: the task grows the
    forest, scores the device's rows and takes their exact quantile, so only
    one model row per device leaves it.  Larger devices are fitted on their
    bounded hash sample, scored in salted groups and thresholded from
    histograms.  Both routes grow the same forest and give the same threshold.
    Returns the ``model_schema`` columns plus ``threshold``.
    """
    safe_ids, _ = _arrow_safe(rows, [c for c in id_cols if c != key])
    sized = join_per_key(rows, counts.select(key, "n"), key, n_keys)
    small = sized.where(F.col("n") <= params.fused_max_rows).drop("n")
    large = sized.where(F.col("n") > params.fused_max_rows).drop("n")
    prepared = small.select(key, *safe_ids, *params.features)
    tagged = prepared.withColumn("_h", unit_hash(f"{params.seed}:sample", *id_cols))
    schema = model_schema(key, _spark_type(rows, key))
    fused_schema = T.StructType(
        list(schema.fields)
        + [T.StructField(c, T.LongType()) for c in ("_n", "_lo", "_hi")]
    )
    tagged = tagged.repartition(python_partitions(rows.sparkSession, n_keys), key)
    fused = tagged.groupBy(key).applyInArrow(_fused_fit_function(key, id_cols, params), fused_schema)
    threshold = threshold_expr(
        F.col("_n"), F.col("_lo"), F.col("_hi"), F.col("c_norm"), F.col("n_trees"), params.contamination
    )
    fused = fused.withColumn("threshold", threshold).drop("_n", "_lo", "_hi")
    large_counts = counts.where(F.col("n") > params.fused_max_rows)
    n_large = large_counts.count()
    if n_large == 0:
        return fused
    models = fit_forests(large, key, id_cols, params, large_counts)
    scored = materialize(score_rows(large, models, key, id_cols, params, large_counts))
    thresholds = device_thresholds(scored, key, params.contamination, n_large)
    return fused.unionByName(join_per_key(models, thresholds.select(key, "threshold"), key, n_large))


def score_own_rows(
    rows: DataFrame,
    key: str,
    id_cols: list[str],
    params: ForestParams,
    counts: DataFrame,
    n_keys: int,
) -> DataFrame:
    """Score every row under the forest fitted on its own device's rows.

    Devices up to ``fused_max_rows`` rows are fitted and scored in one
    grouped task (one shuffle of the rows, no model traffic); larger devices
    get a forest from their bounded hash sample and are scored in salted
    groups.  Both routes grow the same forest from the same sample, so the
    scores do not depend on the route.
    """
    cols = rows.columns
    safe_cols, restored = _arrow_safe(rows, cols)
    sized = join_per_key(rows, counts.select(key, "n"), key, n_keys)
    small = sized.where(F.col("n") <= params.fused_max_rows).drop("n")
    large = sized.where(F.col("n") > params.fused_max_rows).drop("n")
    # Hash the same (time-converted) id values as the sampled route does.
    tagged = small.select(*safe_cols).withColumn("_h", unit_hash(f"{params.seed}:sample", *id_cols))
    out_schema = T.StructType(
        [T.StructField(c, T.LongType() if c in restored else _spark_type(rows, c)) for c in cols]
        + [
            T.StructField("path_total", T.LongType()),
            T.StructField("c_norm", T.DoubleType()),
            T.StructField("n_trees", T.IntegerType()),
            T.StructField("_n", T.LongType()),
            T.StructField("_lo", T.LongType()),
            T.StructField("_hi", T.LongType()),
        ]
    )
    tagged = tagged.repartition(python_partitions(rows.sparkSession, n_keys), key)
    fused = tagged.groupBy(key).applyInArrow(_fused_function(id_cols, params, cols), out_schema)
    fused = _restore(fused, restored)
    fused = fused.withColumn("score", score_expr(F.col("path_total"), F.col("c_norm"), F.col("n_trees")))
    fused = fused.withColumn(
        "threshold", threshold_expr(F.col("_n"), F.col("_lo"), F.col("_hi"), F.col("c_norm"), F.col("n_trees"), params.contamination)
    ).drop("_n", "_lo", "_hi")
    large_counts = counts.where(F.col("n") > params.fused_max_rows)
    if large_counts.isEmpty():
        return fused
    # Large devices: bounded-sample forest, salted scoring, histogram quantile.
    models = fit_forests(large, key, id_cols, params, large_counts)
    scored = materialize(score_rows(large, models, key, id_cols, params, large_counts))
    n_large = large_counts.count()
    thresholds = device_thresholds(scored, key, params.contamination, n_large)
    return fused.unionByName(join_per_key(scored, thresholds.select(key, "threshold"), key, n_large))


def values_at_ranks(
    values: DataFrame, key: str, value: str, targets: DataFrame, n_keys: int, shift: int = 16
) -> DataFrame:
    """The ``value`` at each 0-based ascending ``rank`` of ``targets`` (key, rank).

    Also returns ``below``, how many of the key's values are strictly smaller.

    Exact selection without sorting a device's rows in one task: a histogram
    of ``value >> shift`` locates each rank's bucket, and a second histogram of
    the exact values inside those buckets only locates the value.  Both are
    partially aggregated before their shuffle.
    """
    bucket = F.shiftright(F.col(value), shift)
    hist = values.groupBy(key, bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_before", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    located = (
        targets.join(hist, key)
        .where((F.col("rank") >= F.col("_before")) & (F.col("rank") < F.col("_before") + F.col("_c")))
        .select(key, "rank", "_bucket", (F.col("rank") - F.col("_before")).alias("_rest"))
    )
    needed = located.select(key, "_bucket").distinct()
    if n_keys <= BROADCAST_MAX_KEYS:
        needed = F.broadcast(needed)
    inside = values.select(key, value, bucket.alias("_bucket")).join(needed, [key, "_bucket"], "left_semi")
    hist2 = inside.groupBy(key, "_bucket", value).agg(F.count(F.lit(1)).alias("_c"))
    before2 = (
        Window.partitionBy(key, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    )
    hist2 = hist2.withColumn("_before", F.coalesce(F.sum("_c").over(before2), F.lit(0)))
    return (
        located.join(hist2, [key, "_bucket"])
        .where((F.col("_rest") >= F.col("_before")) & (F.col("_rest") < F.col("_before") + F.col("_c")))
        .select(
            key,
            "rank",
            value,
            (F.col("rank") - F.col("_rest") + F.col("_before")).alias("below"),
        )
    )


def quantile_positions(n: Column, contamination: float) -> tuple[Column, Column]:
    """(k, frac): the linear-interpolation position (n - 1)(1 - contamination), exactly.

    The position is computed in decimal arithmetic so that, for instance,
    0.9 * 30 is exactly 27 and never 26.999...
    """
    q = Decimal(repr(1.0 - contamination))
    pos = (n - 1).cast("decimal(38,0)") * F.lit(q)
    k = F.floor(pos).cast("bigint")
    frac = (pos - F.floor(pos)).cast("double")
    return k, frac


def threshold_expr(n: Column, lo_total: Column, hi_total: Column, c_norm: Column, n_trees: Column, contamination: float) -> Column:
    """Interpolated (1 - contamination) score quantile from the path totals at its two ends.

    ``lo_total`` is the path total of the k-th smallest score and
    ``hi_total`` that of the next one.  Interpolation may round onto the
    upper score; the lower one then gives the same labels on the training
    rows, so it is used instead.
    """
    _, frac = quantile_positions(n, contamination)
    lo = score_expr(lo_total, c_norm, n_trees)
    hi = score_expr(hi_total, c_norm, n_trees)
    interpolated = lo + frac * (hi - lo)
    return F.when((frac == 0) | (interpolated >= hi), lo).otherwise(interpolated)


def device_thresholds(
    scored: DataFrame, key: str, contamination: float, n_keys: int
) -> DataFrame:
    """Per device: n, the interpolated ``1 - contamination`` quantile of its scores, and the count above it.

    ``scored`` needs ``path_total``, ``c_norm`` and ``n_trees`` (constant per
    device); score decreases as path_total grows, so the k-th smallest score
    is the (n-1-k)-th smallest path total.
    """
    per_key = scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("c_norm").alias("c_norm"),
        F.first("n_trees").alias("n_trees"),
    )
    k, frac = quantile_positions(F.col("n"), contamination)
    per_key = per_key.select("*", k.alias("k"), frac.alias("frac"))
    targets = per_key.select(key, (F.col("n") - 1 - F.col("k")).alias("rank")).unionByName(
        per_key.where(F.col("k") < F.col("n") - 1).select(
            key, (F.col("n") - 2 - F.col("k")).alias("rank")
        )
    )
    picked = values_at_ranks(scored.select(key, "path_total"), key, "path_total", targets, n_keys)
    lo_rank = F.col("n") - 1 - F.col("k")
    ends = (
        picked.join(per_key.select(key, "n", "k"), key)
        .groupBy(key)
        .agg(
            F.max(F.when(F.col("rank") == lo_rank, F.col("path_total"))).alias("_lo"),
            F.max(F.when(F.col("rank") == lo_rank - 1, F.col("path_total"))).alias("_hi"),
        )
    )
    both = per_key.join(ends, key)
    threshold = threshold_expr(
        F.col("n"), F.col("_lo"), F.coalesce(F.col("_hi"), F.col("_lo")), F.col("c_norm"), F.col("n_trees"), contamination
    )
    return both.select(key, "n", threshold.alias("threshold"))


def label_rows(scored: DataFrame) -> DataFrame:
    """``is_anomaly``: score strictly above the device's threshold; null without a model."""
    return scored.withColumn("is_anomaly", F.col("score") > F.col("threshold"))


def filter_anomalies(labelled: DataFrame) -> DataFrame:
    """Rows labelled unusual; rows labelled usual or without a label are dropped."""
    return labelled.where(F.col("is_anomaly"))


def prediction_of(is_anomaly):
    """The two-valued form of a label: -1 for unusual, +1 for usual, null without a label."""
    return F.when(is_anomaly, F.lit(-1)).when(~is_anomaly, F.lit(1))


def thresholds_of(scored: DataFrame, key: str) -> DataFrame:
    """Per device: its row count and threshold, from rows that carry the threshold."""
    return scored.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.first("threshold").alias("threshold"))


def usable_rows(rows: DataFrame, key: str, features) -> DataFrame:
    """Rows that can enter a forest: a key and finite values for every feature."""
    cond = F.col(key).isNotNull()
    for f in features:
        c = F.col(f).cast("double")
        cond = cond & c.isNotNull() & ~F.isnan(c) & ~c.isin(float("inf"), float("-inf"))
    return rows.where(cond)
