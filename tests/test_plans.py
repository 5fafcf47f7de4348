"""Physical plans: pushdown, pruning, exchanges and no Python where expressions suffice."""

from __future__ import annotations

import os

from vitalwatch.config import MonitorSettings
from vitalwatch.operators import clean, windows


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def _readings(spark, folder):
    return spark.read.parquet(os.path.join(folder, "vital_readings.parquet"))


def test_cleaning_pushes_the_key_filter_and_stays_in_the_jvm(spark, sf0001):
    plan = _plan(clean.clean_readings(_readings(spark, sf0001)))
    assert "PushedFilters: [IsNotNull(patient_id)]" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_window_metrics_has_one_exchange_and_prunes_columns(spark, sf0001):
    metrics = windows.window_metrics(clean.clean_readings_without_ranges(_readings(spark, sf0001)), MonitorSettings())
    plan = _plan(metrics)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_avg" in plan and "Expand" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    for unused in ("device_id", "anomaly_type", "source_file", "landed_at"):
        assert unused not in scan


def test_rebalanced_scan_still_prunes_and_pushes(spark, sf0001):
    from vitalwatch.plans import batch_jobs

    plan = _plan(batch_jobs.window_metrics(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "vital_readings" in line][0]
    for unused in ("device_id", "anomaly_type", "source_file", "landed_at"):
        assert unused not in scan
    assert "IsNotNull(patient_id)" in scan


def test_forest_scores_in_place_without_a_join(spark, sf0001):
    from vitalwatch.operators import forest
    from vitalwatch.plans import batch_jobs
    from vitalwatch.session import materialize

    scored = forest.detect_outliers(materialize(batch_jobs.window_metrics(spark, sf0001)), materialized=True)
    plan = _plan(scored)
    assert "ArrowEvalPython" in plan
    assert "Join" not in plan
