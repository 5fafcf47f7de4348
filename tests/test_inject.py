"""Spike injection laws on the readings table."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from vitalwatch.operators.inject import inject_anomalies


def test_injection_rate_kinds_and_reproducibility(spark, sf001):
    readings = spark.read.parquet(os.path.join(sf001, "vital_readings.parquet"))
    n = readings.count()
    out = inject_anomalies(readings, seed=42)
    chosen = out.where("injected")
    c = chosen.count()
    assert abs(c - 0.05 * n) <= 4 * math.sqrt(0.0475 * n)
    kinds = {r["anomaly_type"]: r["count"] for r in chosen.groupBy("anomaly_type").count().collect()}
    for label in ("Arrhythmia", "Glucose Spike", "Hypertensive Crisis"):
        assert abs(kinds[label] - c / 3) <= 4 * math.sqrt(2 * c / 9)
    ranges = chosen.agg(
        F.min(F.when(F.col("anomaly_type") == "Arrhythmia", F.col("heart_rate"))).alias("lo"),
        F.max(F.when(F.col("anomaly_type") == "Arrhythmia", F.col("heart_rate"))).alias("hi"),
    ).first()
    assert 160 <= ranges.lo and ranges.hi <= 220
    again = inject_anomalies(readings.repartition(5), seed=42)
    assert out.exceptAll(again).count() == 0
    untouched = out.where(~F.col("injected")).drop("injected")
    assert untouched.exceptAll(readings).count() == 0
