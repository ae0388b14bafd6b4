import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwatch.functions.forest import average_path_length, grow_forest, packed, path_totals, unpacked
from fleetwatch.functions.hashing import unit_hash
from fleetwatch.operators.forest import (
    KEYS_PER_PARTITION,
    ForestParams,
    device_counts,
    filter_anomalies,
    fit_forests,
    prediction_of,
    python_partitions,
    score_own_rows,
    score_rows,
    values_at_ranks,
)
from fleetwatch.operators.readings import LOG_POSITION, dedupe_readings
from fleetwatch.operators.training import train_test_split
from fleetwatch.plans import detection
from fleetwatch.sources.tables import read_table

PARAMS = detection.SENSOR_FOREST


def _scores(X, fit_rows, params=PARAMS):
    psi, depth, forest = grow_forest(fit_rows, params.n_trees, params.max_samples, params.seed)
    totals = path_totals(X, forest, depth)
    c = average_path_length(np.array([psi]))[0]
    if c == 0:
        return np.full(len(X), 0.5)
    return 2.0 ** (-(totals / (params.n_trees * 1e6)) / c)


def test_planted_outlier_scores_highest():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(300, 3))
    X[17] = [9.0, -9.0, 9.0]
    s = _scores(X, X)
    assert int(np.argmax(s)) == 17
    assert np.all((s > 0) & (s <= 1))


@pytest.mark.parametrize("n", [1, 2, 40, 300])
def test_packed_forest_is_small_and_scores_alike(n):
    X = np.random.default_rng(n).normal(size=(n, 3))
    _, depth, forest = grow_forest(X, 20, 64, 5)
    parts = packed(forest)
    assert sum(len(parts[name]) for name in ("feature", "value", "path")) <= 7 * forest.feature.size
    again = unpacked(**parts)
    for name in ("feature", "value", "left", "roots"):
        assert np.array_equal(getattr(again, name), getattr(forest, name)), name
    assert np.array_equal(path_totals(X, again, depth), path_totals(X, forest, depth))


def test_stages_with_models_have_more_partitions_for_more_devices(spark):
    assert python_partitions(spark, 100_000) * KEYS_PER_PARTITION >= 100_000


def test_single_row_scores_half():
    X = np.array([[1.0, 2.0, 3.0]])
    assert _scores(X, X)[0] == 0.5


def test_identical_rows_score_equally():
    X = np.array([[1.0, 2.0, 3.0]] * 5 + [[4.0, 5.0, 6.0]] * 3)
    s = _scores(X, X)
    assert len(set(s[:5])) == 1 and len(set(s[5:])) == 1


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    clean = dedupe_readings(read_table(spark, small_dir, "sensor_messages"))
    rows = detection.detect_anomalies(clean)
    h = unit_hash(f"{PARAMS.seed}:sample", *LOG_POSITION)
    with_hash = rows.withColumn("_h", h)
    return with_hash.toPandas()


def test_labels_match_single_machine_forest(labelled):
    """The distributed route (hash sample, salted scoring, histogram quantile) equals a direct fit."""
    for device, g in labelled.groupby("device_id"):
        g = g.sort_values(["_h", "topic", "kafka_partition", "log_offset"])
        X = g[["temperature", "humidity", "pressure"]].to_numpy()
        fit_rows = X[: min(len(X), PARAMS.sample_cap)]
        s = _scores(X, fit_rows)
        q = np.quantile(s, 0.9, method="linear")
        want = s > q
        assert (g["is_anomaly"].to_numpy() == want).all(), device


def test_flag_counts_follow_contamination(labelled):
    for _, g in labelled.groupby("device_id"):
        n = len(g)
        assert g["is_anomaly"].sum() <= math.ceil((n - 1) / 10)
        if n <= 2:
            assert g["is_anomaly"].sum() == 0


def test_labels_ignore_partitioning(spark, small_dir, labelled):
    clean = dedupe_readings(read_table(spark, small_dir, "sensor_messages")).repartition(13)
    again = detection.detect_anomalies(clean).select(*LOG_POSITION, "is_anomaly").toPandas()
    merged = again.merge(labelled[[*LOG_POSITION, "is_anomaly"]], on=LOG_POSITION)
    assert len(merged) == len(labelled)
    assert (merged["is_anomaly_x"] == merged["is_anomaly_y"]).all()


def test_large_device_route_equals_fused_route(spark, small_dir, labelled):
    """Sampled fit, salted scoring and histogram thresholds give the fused route's results."""
    clean = dedupe_readings(read_table(spark, small_dir, "sensor_messages"))
    whole = detection.anomaly_score(clean).toPandas()
    params = ForestParams(features=PARAMS.features, rows_per_group=7, fused_max_rows=5)
    salted = detection.anomaly_score(clean, params).toPandas()
    merged = whole.merge(salted, on=[*LOG_POSITION, "device_id"])
    assert len(merged) == len(whole)
    assert (merged["score_x"] == merged["score_y"]).all()
    again = detection.detect_anomalies(clean, params).select(*LOG_POSITION, "is_anomaly").toPandas()
    both = again.merge(labelled[[*LOG_POSITION, "is_anomaly"]], on=LOG_POSITION)
    assert len(both) == len(labelled)
    assert (both["is_anomaly_x"] == both["is_anomaly_y"]).all()


def test_trees_draw_from_all_rows_of_a_large_device(spark):
    """Rows beyond the first n_trees * max_samples in hash order train trees too, in either route."""
    fused = ForestParams(features=("x",), n_trees=4, max_samples=16)
    sampled = ForestParams(features=("x",), n_trees=4, max_samples=16, fused_max_rows=5)
    rows = spark.range(3000).select(F.lit("d").alias("device_id"), "id", unit_hash(f"{fused.seed}:sample", "id").alias("h"))
    last = rows.orderBy("h").limit(fused.sample_cap).agg(F.max("h")).first()[0]
    rows = rows.select("device_id", "id", F.when(F.col("h") <= last, 0.0).otherwise(F.col("id").cast("double")).alias("x"))
    counts = device_counts(rows, "device_id")
    model = fit_forests(rows, "device_id", ["id"], fused, counts).first()
    assert model.n_train == 3000 and model.sample_size == 16 and not model.short_sample
    assert all(model.feature[root] == 0 for root in model.roots)
    one, other = (
        {r.id: r.path_total for r in score_own_rows(rows, "device_id", ["id"], p, counts, 1).collect()} for p in (fused, sampled)
    )
    assert len(one) == 3000 and one == other


def test_values_at_ranks_matches_sorting(spark):
    rng = np.random.default_rng(3)
    rows = [(int(k), int(v)) for k, v in zip(rng.integers(0, 5, 3000), rng.integers(0, 400_000, 3000))]
    rows += [(9, 5)] * 10  # a key whose values are all tied
    df = spark.createDataFrame(rows, "k int, v bigint")
    by_key = {}
    for k, v in rows:
        by_key.setdefault(k, []).append(v)
    targets = [(k, r) for k, vs in by_key.items() for r in {0, len(vs) // 3, len(vs) - 1}]
    got = values_at_ranks(df, "k", "v", spark.createDataFrame(targets, "k int, rank bigint"), 10, shift=10).collect()
    assert len(got) == len(targets)
    for r in got:
        ordered = sorted(by_key[r.k])
        assert r.v == ordered[r["rank"]]
        assert r.below == sum(1 for x in ordered if x < r.v)


def test_split_sizes_are_exact_and_stable(spark, small_dir):
    clean = dedupe_readings(read_table(spark, small_dir, "sensor_messages"))
    a = detection.split_readings(clean).toPandas()
    b = detection.split_readings(clean.repartition(5)).toPandas()
    for device, g in a.groupby("device_id"):
        n = len(g)
        want = 0 if n == 1 else math.ceil(0.2 * n)
        assert (g["part"] == "test").sum() == want, device
    merged = a.merge(b, on=LOG_POSITION)
    assert (merged["part_x"] == merged["part_y"]).all()


def test_split_breaks_hash_ties_by_id(spark):
    # Rows whose split hash is forced equal must still give exact test sizes.
    df = spark.createDataFrame([(1, i) for i in range(11)], "device_id int, rid bigint")
    counts = df.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
    out = train_test_split(df.withColumn("same", F.lit(1)), "device_id", ["same"], counts, 1)
    assert out.where("part = 'test'").count() == 3


def test_prediction_form_and_filter_keep_only_flagged(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "id int, is_anomaly boolean")
    out = {r.id: r.p for r in df.select("id", prediction_of(F.col("is_anomaly")).alias("p")).collect()}
    assert out == {1: -1, 2: 1, 3: None}
    assert [r.id for r in filter_anomalies(df).collect()] == [1]


def test_label_forms_agree_with_flags(spark, small_dir, labelled):
    clean = dedupe_readings(read_table(spark, small_dir, "sensor_messages"))
    forms = detection.label_anomalies(clean).toPandas()
    assert len(forms) == len(labelled)
    assert ((forms.prediction == -1) == forms.is_anomaly).all()
    assert ((forms.score > forms.threshold) == forms.is_anomaly).all()
    merged = forms.merge(labelled[[*LOG_POSITION, "is_anomaly"]], on=LOG_POSITION)
    assert (merged.is_anomaly_x == merged.is_anomaly_y).all()


def test_fused_fit_stores_the_sampled_routes_models(spark, small_dir, scratch):
    """Fitting small devices in one grouped task stores the same forests and thresholds as the sampled route."""
    clean = dedupe_readings(read_table(spark, small_dir, "sensor_messages")).select(
        *LOG_POSITION, "device_id", "event_time", *PARAMS.features
    )
    fused = detection.fit_device_models(clean, f"{scratch}/fused").toPandas()
    sampled_params = ForestParams(features=PARAMS.features, rows_per_group=7, fused_max_rows=5)
    sampled = detection.fit_device_models(clean, f"{scratch}/sampled", params=sampled_params).toPandas()
    merged = fused.merge(sampled, on="device_id")
    assert len(merged) == len(fused) == len(sampled)
    assert (merged.n_train_x == merged.n_train_y).all()
    assert (merged.sample_size_x == merged.sample_size_y).all()
    assert np.allclose(merged.threshold_x, merged.threshold_y, rtol=0, atol=1e-12)
    f_nodes = spark.read.parquet(f"{scratch}/fused/versions").select("device_id", "value").toPandas()
    s_nodes = spark.read.parquet(f"{scratch}/sampled/versions").select("device_id", "value").toPandas()
    both = f_nodes.merge(s_nodes, on="device_id")
    assert all(np.array_equal(a, b) for a, b in zip(both.value_x, both.value_y))


def test_devices_reach_python_as_arrow_tables(spark, scratch):
    rows = spark.range(40).select(
        F.lit("t").alias("topic"), F.lit(0).alias("kafka_partition"), F.col("id").alias("log_offset"), (F.col("id") % 2).cast("int").alias("device_id"),
        F.timestamp_seconds(F.col("id")).alias("event_time"), *[F.rand(i).alias(m) for i, m in enumerate(PARAMS.features)],
    )
    models = detection.fitted_models(rows.where("device_id = 0"))
    counts = device_counts(rows, "device_id")
    steps = [models, score_own_rows(rows, "device_id", LOG_POSITION, PARAMS, counts, 2), score_rows(rows, models, "device_id", LOG_POSITION, PARAMS, counts)]
    for step in steps:
        assert "InPandas" not in step._jdf.queryExecution().toString()
    # Rows of the device without a model stay, without a score.
    assert {(r.device_id, r.path_total is None, r.n_trees) for r in steps[2].collect()} == {(0, False, 100), (1, True, None)}


def test_growing_a_forest_takes_little_memory():
    X = np.random.default_rng(3).normal(size=(400, 3))
    grow_forest(X, 100, 256, 42)
    tracemalloc.start()
    grow_forest(X, 100, 256, 42)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2_500_000


def test_walking_the_trees_takes_little_memory_at_a_time():
    X = np.random.default_rng(8).normal(size=(5_000, 3))
    _, depth, forest = grow_forest(X, 100, 256, 42)
    tracemalloc.start()
    path_totals(X, forest, depth)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # More would not stay in the processor's cache.
    assert peak < 1_500_000
