"""Isolation-forest laws on small windows the test builds."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalwatch.operators import forest

SCHEMA = (
    "patient_id string, age_group string, window_start timestamp, avg_hr double, avg_glucose double, "
    "avg_bp_systolic double, avg_bp_diastolic double, avg_spo2 double"
)
BASE = dt.datetime(2025, 6, 2)


def _rows(n, seed=1, spread=(1.0, 1.0, 1.0, 1.0, 0.5)):
    rng = np.random.default_rng(seed)
    return [
        (f"P{i:07d}", "adult", BASE + dt.timedelta(minutes=i), *rng.normal([80, 100, 120, 80, 97], spread).tolist())
        for i in range(n)
    ]


def _detect(spark, rows):
    return forest.detect_outliers(spark.createDataFrame(rows, SCHEMA)).toPandas()


def test_fewer_than_five_complete_rows_skip_the_model(spark):
    rows = _rows(4) + [("PINC", None, BASE, None, 100.0, 120.0, 80.0, 97.0)]
    out = _detect(spark, rows)
    assert len(out) == 5
    assert not out.is_ml_anomaly.any()
    assert (out.anomaly_score == 0.0).all()


def test_five_complete_rows_and_one_incomplete(spark):
    rows = _rows(5) + [("PINC", None, BASE, 80.0, float("nan"), 120.0, 80.0, 97.0)]
    out = _detect(spark, rows).set_index("patient_id")
    scored = out.drop(index="PINC")
    assert ((scored.anomaly_score >= -1) & (scored.anomaly_score < 0)).all()
    assert out.loc["PINC", "anomaly_score"] == 0.0 and not out.loc["PINC", "is_ml_anomaly"]
    assert scored.is_ml_anomaly.sum() == 1


@pytest.mark.parametrize("n", [21, 22, 60, 100])
def test_flag_count_with_distinct_scores(spark, n):
    out = _detect(spark, _rows(n, seed=n))
    assert out.anomaly_score.nunique() == n
    assert out.is_ml_anomaly.sum() == math.ceil(0.05 * (n - 1))
    flagged = out[out.is_ml_anomaly].anomaly_score.max()
    assert flagged < out[~out.is_ml_anomaly].anomaly_score.min()


def test_identical_rows_share_scores_and_are_not_flagged(spark):
    rows = [(f"P{i}", "adult", BASE, 80.0, 100.0, 120.0, 80.0, 97.0) for i in range(20)]
    out = _detect(spark, rows)
    assert out.anomaly_score.nunique() == 1
    assert not out.is_ml_anomaly.any()


def test_distant_row_scores_lowest_and_is_flagged(spark):
    rows = _rows(99) + [("PFAR", "adult", BASE, 200.0, 400.0, 200.0, 120.0, 70.0)]
    out = _detect(spark, rows).sort_values("anomaly_score")
    assert out.iloc[0].patient_id == "PFAR" and out.iloc[0].is_ml_anomaly


def test_constant_feature_gives_no_nan(spark):
    rows = [(p, a, w, hr, g, s, d, 97.0) for p, a, w, hr, g, s, d, _ in _rows(30)]
    out = _detect(spark, rows)
    assert out.anomaly_score.notna().all()
    assert ((out.anomaly_score >= -1) & (out.anomaly_score < 0)).all()


def test_order_and_partitioning_do_not_matter(spark):
    rows = _rows(80, seed=5)
    frame = spark.createDataFrame(rows, SCHEMA)
    first = forest.detect_outliers(frame).toPandas().set_index("patient_id").sort_index()
    shuffled = frame.repartition(7).orderBy(F.rand(3))
    second = forest.detect_outliers(shuffled).toPandas().set_index("patient_id").sort_index()
    assert (first.anomaly_score == second.anomaly_score).all()
    assert (first.is_ml_anomaly == second.is_ml_anomaly).all()


def test_large_batches_are_sampled_for_each_tree(spark):
    # Far more rows than a tree takes, so most are dropped by their numbers before the ranking.
    rows = _rows(400, seed=9)
    frame = spark.createDataFrame(rows, SCHEMA)
    out = forest.detect_outliers(frame, trees=50, max_samples=16).toPandas()
    assert out.anomaly_score.nunique() == 400
    assert out.is_ml_anomaly.sum() == math.ceil(0.05 * 399)


def test_trees_draw_from_all_rows(spark):
    frame = spark.createDataFrame(_rows(400, seed=9), SCHEMA)
    scaled = frame.select("patient_id", "age_group", "window_start", *forest.feature_stats(frame).z_columns())
    sample = forest.sample_for_trees(scaled, 400, trees=100, max_samples=16).toPandas()
    assert (sample.groupby("tree").size() == 16).all() and sample.tree.nunique() == 100
    assert len(sample.drop_duplicates(forest.Z_COLUMNS)) > 380


def test_standardize_population_deviation(spark):
    frame = spark.createDataFrame(_rows(50), SCHEMA)
    z = forest.standardize_features(frame).toPandas()
    for col in forest.Z_COLUMNS:
        assert abs(z[col].mean()) < 1e-9
        assert abs(z[col].std(ddof=0) - 1) < 1e-9
