"""Streaming window state on a small raw zone the test writes: late data and restarts."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from vitalwatch.config import MonitorSettings
from vitalwatch.streaming import windows as stream_windows
from vitalwatch.streaming.readings import stream_landed_readings

DAY = "2025-06-02"
# One patient, one file per trigger; the last file holds readings that arrive late.
FILES = [
    ["12:00:30"],
    ["12:20:00"],
    ["12:21:00"],
    ["12:00:40", "12:08:30", "12:15:00"],
]


def _write_raw_zone(root, heart_rate=80.0):
    base = dt.datetime(2025, 6, 2, 13, 0, tzinfo=dt.timezone.utc).timestamp()
    for i, times in enumerate(FILES):
        path = os.path.join(root, "vitals", "consumer-00", f"batch-{i}.json")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as handle:
            for t in times:
                handle.write(json.dumps({
                    "patient_id": "P1", "age_group": "adult", "heart_rate": heart_rate, "bp_systolic": 120.0,
                    "bp_diastolic": 80.0, "glucose": 100.0, "spo2": 98.0,
                    "timestamp": f"{DAY}T{t}+00:00", "device_id": "DEV-P1", "anomaly_type": None,
                }) + "\n")
        os.utime(path, (base + 60 * i, base + 60 * i))


def _run(spark, raw, work, max_files=1):
    stream_windows.prepare_session(spark)
    query = stream_windows.start_window_changelog(
        stream_landed_readings(spark, raw, max_files=max_files), MonitorSettings(),
        os.path.join(work, "changelog"), os.path.join(work, "checkpoint"), {"availableNow": True},
    )
    query.awaitTermination()
    return query


def test_late_readings_and_changelog(spark, scratch_dir):
    raw, work = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "work")
    _write_raw_zone(raw)
    query = _run(spark, raw, work)
    changelog = stream_windows.read_changelog(spark, os.path.join(work, "changelog"))
    emitted = {
        (r.batch_id, r.window_start.strftime("%H:%M"), r.reading_count)
        for r in changelog.select("batch_id", "window_start", "reading_count").collect()
    }
    batch3 = sorted((w, c) for b, w, c in emitted if b == 3)
    assert batch3 == [("12:07", 1), ("12:08", 1), ("12:11", 1), ("12:12", 1), ("12:13", 1), ("12:14", 1), ("12:15", 1)]
    assert sorted((w, c) for b, w, c in emitted if b == 2) == [("12:17", 2), ("12:18", 2), ("12:19", 2), ("12:20", 2), ("12:21", 1)]
    dropped = sum(p["stateOperators"][0].get("numRowsDroppedByWatermark", 0) for p in query.recentProgress)
    assert dropped == 8

    # The admitted rows with their batch numbers, as the stream above admitted them.
    rows = [
        ("P1", "adult", 80.0, 120.0, 80.0, 100.0, 98.0, f"{DAY}T{t}+00:00", "DEV-P1", None, f"vitals/consumer-00/batch-{i}.json", None, i)
        for i, times in enumerate(FILES) for t in times
    ]
    admitted = spark.createDataFrame(
        rows,
        "patient_id string, age_group string, heart_rate double, bp_systolic double, bp_diastolic double, "
        "glucose double, spo2 double, timestamp string, device_id string, anomaly_type string, "
        "source_file string, landed_at timestamp, batch_id bigint",
    )
    late = stream_windows.late_readings_dropped(admitted, MonitorSettings())
    assert late.count() == 8
    assert late.where(F.col("event_time") == F.lit(f"{DAY} 12:08:30").cast("timestamp")).count() == 3


def test_restart_resumes_without_repeats(spark, scratch_dir):
    raw, work = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "work")
    _write_raw_zone(raw)
    first = _run(spark, raw, work, max_files=1)
    assert sum(p["numInputRows"] for p in first.recentProgress) == 6
    again = _run(spark, raw, work, max_files=1)
    assert sum(p["numInputRows"] for p in again.recentProgress) == 0
    changelog = stream_windows.read_changelog(spark, os.path.join(work, "changelog"))
    assert sorted(r.batch_id for r in changelog.select("batch_id").distinct().collect()) == [0, 1, 2, 3]
