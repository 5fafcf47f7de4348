"""Late readings worked out in batch: against DuckDB statements, their laws, and repeated repairs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows, duck
from tests.test_streaming import _run, _write_raw_zone
from vitalwatch.operators import lateness
from vitalwatch.operators.windows import readings_by_window, window_column
from vitalwatch.plans import batch_jobs
from vitalwatch.schema import READING_SCHEMA
from vitalwatch.streaming.windows import final_window_values, read_changelog

CASES = {
    "late_readings_dropped": (batch_jobs.late_readings_dropped, lateness.LATE_READINGS_DROPPED_SQL),
    "window_metrics_drift": (batch_jobs.window_metrics_drift, lateness.WINDOW_METRICS_DRIFT_SQL),
    "window_changelog": (batch_jobs.window_changelog, lateness.WINDOW_CHANGELOG_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, data).toPandas(), duck(data).sql(sql).df())


def test_drift_follows_from_dropped_readings(spark, sf001):
    drift = batch_jobs.window_metrics_drift(spark, sf001).toPandas()
    dropped = batch_jobs.late_readings_dropped(spark, sf001).count()
    assert drift["dropped_readings"].sum() == dropped > 0
    columns = [c for c in drift.columns if c.endswith("_drift")]
    whole = drift[drift["dropped_readings"] == 0]
    assert (whole[columns].fillna(0) == 0).all(axis=None)
    assert (drift[[c for c in columns if c.startswith("max")]].fillna(0) <= 0).all(axis=None)


def test_changelog_equals_that_of_the_running_stream(spark, scratch_dir):
    raw, work = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "work")
    _write_raw_zone(raw)
    _run(spark, raw, work)
    files = spark.read.json(raw, recursiveFileLookup=True, schema=READING_SCHEMA)
    landed = files.select("*", F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_modification_time").alias("landed_at"))
    settings = batch_jobs.MonitorSettings()
    marked = lateness.marked(batch_jobs.clean.clean_readings_without_ranges(landed), lateness.admission(landed, 1), settings)
    found = lateness.window_changelog(marked, settings)
    assert_same_rows(found.toPandas(), read_changelog(spark, os.path.join(work, "changelog")).toPandas())


def _marked_readings(spark):
    times = ["1969-12-31 23:58:30", "2025-06-02 00:29:59.5", "2025-06-02 00:30:00", "2025-06-02 00:34:10"]
    rows = [(p, None, 70.0, float(i), t) for i, t in enumerate(times) for p in ("a", "b")]
    found = spark.createDataFrame(rows, "patient_id string, age_group string, heart_rate double, glucose double, event_time string")
    vitals = {v: F.lit(1.0) for v in ("bp_systolic", "bp_diastolic", "spo2")}
    late = {"event_time": F.col("event_time").cast("timestamp"), "batch_id": F.lit(1), "watermark": F.lit("2025-06-02 00:01:00").cast("timestamp")}
    return found.withColumns(vitals | late)


@pytest.mark.parametrize("length, slide", [("5 minutes", "1 minute"), ("7 minutes", "2 minutes"), ("5 minutes", "5 minutes")])
def test_readings_dealt_by_time_lie_in_the_same_windows(spark, length, slide):
    settings = batch_jobs.MonitorSettings(window_duration=length, slide_duration=slide)
    readings = _marked_readings(spark)
    columns = ["patient_id", "event_time", "window_start", "window_end"]
    window = readings.withColumn("window", window_column(settings))
    expected = window.withColumns({"window_start": F.col("window.start"), "window_end": F.col("window.end")})
    assert_same_rows(readings_by_window(readings, settings, 3).select(*columns).toPandas(), expected.select(*columns).toPandas())


def _assert_dealt_once_before_summing(frame):
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Aggregate" not in plan.split("Exchange ")[1]


def test_changelog_shuffles_each_reading_once(spark):
    _assert_dealt_once_before_summing(lateness.window_changelog(_marked_readings(spark), batch_jobs.MonitorSettings()))


def test_drift_is_summed_where_the_readings_are_dealt_to(spark):
    _assert_dealt_once_before_summing(lateness.compared_metrics(_marked_readings(spark), batch_jobs.MonitorSettings()))


def test_more_readings_are_shared_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(lateness, "READINGS_PER_TASK", 10)
    assert lateness.tasks_for(spark.range(1001)) == 101


def test_last_revisions_are_the_live_results(spark, sf001):
    last = final_window_values(batch_jobs.window_changelog(spark, sf001)).toPandas()
    drift = batch_jobs.window_metrics_drift(spark, sf001).where("stream_readings > 0").toPandas()
    assert len(last) == len(drift) and last["reading_count"].sum() == drift["stream_readings"].sum()


def test_chunks_of_batches_give_the_same_watermarks(spark, monkeypatch):
    times = [(i, f"2025-06-02 {(7 * i) % 20:02d}:00:00") for i in range(25)] + [(3, None), (25, None)]
    latest = spark.createDataFrame(times, "batch_id long, event_time string").withColumn("event_time", F.col("event_time").cast("timestamp"))
    whole = lateness.watermarks(latest, batch_jobs.MonitorSettings()).orderBy("batch_id").collect()
    monkeypatch.setattr(lateness, "CHUNK", 4)
    assert lateness.watermarks(latest, batch_jobs.MonitorSettings()).orderBy("batch_id").collect() == whole
    assert whole[0].watermark is None and whole[25].watermark.hour == 18
