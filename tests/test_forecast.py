"""Forecasts of abnormal windows: the pairs, the split in time, and a saved model."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel

from vitalwatch.operators import forecast
from vitalwatch.plans import batch_jobs
from vitalwatch.sources import tables


def test_forecast_beats_the_usual_share_and_scores_later_windows(spark, sf001, scratch_dir):
    folder = os.path.join(scratch_dir, "model")
    found = batch_jobs.forecast_abnormal_windows(spark, sf001, folder).toPandas()
    settings = tables.monitor_settings(spark, sf001)
    windows = batch_jobs.tumbling_window_metrics(spark, sf001)
    pairs = forecast.following_pairs(windows, settings).select("window_start", "abnormal_next").toPandas()
    starts = sorted(pairs["window_start"])
    end = starts[-(-8 * len(starts) // 10) - 1]
    later = pairs[pairs["window_start"] > end]
    assert len(found) == len(later) and found["abnormal_next"].sum() == later["abnormal_next"].sum()
    usual = pairs[pairs["window_start"] <= end]["abnormal_next"].mean()
    error = ((found["probability"] - found["abnormal_next"]) ** 2).mean()
    assert error < 0.9 * ((usual - found["abnormal_next"]) ** 2).mean()
    again = forecast.scored(windows, PipelineModel.load(folder), settings).toPandas()
    both = found.merge(again, on=["patient_id", "age_group", "window_start"], suffixes=("", "_again"))
    assert len(both) == len(found) and (both["probability"] - both["probability_again"]).abs().max() < 1e-9
    assert again["probability"].between(0, 1).all()


def test_no_pairs_give_no_forecast(spark, sf0001):
    settings = tables.monitor_settings(spark, sf0001)
    windows = batch_jobs.tumbling_window_metrics(spark, sf0001).limit(0)
    assert batch_jobs.forecasts(windows, settings).count() == 0
