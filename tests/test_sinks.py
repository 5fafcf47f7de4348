"""Sinks: replayed writes, the current-state table and alert delivery."""

from __future__ import annotations

import os

import pytest

from vitalwatch.config import MonitorSettings, interval_seconds
from vitalwatch.operators import output, state
from vitalwatch.schema import PROCESSED_SCHEMA


def _row(batch, at, start="2025-06-02 00:05:00", hr=80.0, anomalous=False, patient="P1", age="adult"):
    return (
        patient, age, start, "2025-06-02 00:10:00", hr, 120.0, 80.0, 100.0, 98.0, 3, hr, 100.0, 120.0,
        "Tachycardia (HR=130.0 bpm)" if anomalous else "", False, -0.4, anomalous,
        "Tachycardia (HR=130.0 bpm)" if anomalous else "", at, batch,
    )


def test_settings_and_intervals():
    settings = MonitorSettings.from_rows(
        [{"setting": "window_duration", "value": "10 minutes"}, {"setting": "heart_rate_max", "value": "110"}]
    )
    assert settings.window_seconds == 600 and settings.heart_rate_max == 110.0
    assert settings.window_minutes_text == "10 minutes" and settings.tumbling().slide_seconds == 600
    assert interval_seconds("1 minute") == 60


def test_replayed_batch_replaces_its_partitions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "processed")
    first = spark.createDataFrame([_row(1, "t1"), _row(2, "t1", start="2025-06-02")], PROCESSED_SCHEMA)
    output.write_processed(first, path)
    replay = spark.createDataFrame([_row(1, "t2", hr=90.0)], PROCESSED_SCHEMA)
    output.write_processed(replay, path)
    rows = {(r.batch_id, r.processed_at, r.avg_hr) for r in output.read_processed(spark, path).collect()}
    assert rows == {(1, "t2", 90.0), (2, "t1", 80.0)}
    dates = {str(r.window_date) for r in output.read_processed(spark, path).collect()}
    assert dates == {"2025-06-02"}


def test_state_table_merges_are_idempotent_and_order_free(spark, scratch_dir):
    table = state.WindowStateTable(spark, os.path.join(scratch_dir, "state"))
    older = spark.createDataFrame([_row(1, "t1", hr=70.0)], PROCESSED_SCHEMA)
    newer = spark.createDataFrame([_row(2, "t2", hr=75.0), _row(2, "t2", start="2025-06-02 00:06:00")], PROCESSED_SCHEMA)
    table.merge(newer)
    table.merge(older)
    table.merge(newer)
    rows = sorted((r.window_start, r.batch_id, r.avg_hr) for r in table.read().collect())
    assert rows == [("2025-06-02 00:05:00", 2, 75.0), ("2025-06-02 00:06:00", 2, 80.0)]
    assert table.last_merged() == (2, "t2")


def test_replayed_batches(spark):
    rows = [
        _row(1, "t1"), _row(1, "t1", start="2025-06-02 00:06:00"),
        _row(1, "t2"), _row(1, "t2", start="2025-06-02 00:06:00"),
        _row(2, "t1"), _row(2, "t3", hr=99.0),
        _row(3, "t1"),
    ]
    frame = spark.createDataFrame(rows, PROCESSED_SCHEMA)
    out = {r.batch_id: r for r in output.replayed_batches(frame).collect()}
    assert set(out) == {1, 2}
    assert out[1].identical and out[1].writes == 2 and out[1].min_rows == 2
    assert not out[2].identical and out[2].last_processed_at == "t3"


def test_lines_land_exactly_as_they_came(spark, scratch_dir):
    from vitalwatch.sources import landing

    bodies = ["﻿{\"a\": 1}", "", " x\r\ny ", "é ", "{}", "{}", "last\n"]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").coalesce(1)
    landing.land_raw_batch(rows, scratch_dir + "/raw")
    found = [r.value for r in landing.read_raw_lines(spark, scratch_dir + "/raw").collect()]
    assert sorted(found) == sorted(b.replace("\r", " ").replace("\n", " ") for b in bodies)


def test_state_merges_go_on_after_the_last_write(spark, sf0001, scratch_dir, monkeypatch):
    from tests.frames import assert_same_rows
    from vitalwatch.operators import state
    from vitalwatch.plans import batch_jobs

    merge, calls = state.WindowStateTable.merge, []

    def fail_third(table, writes):
        calls.append(writes.count())
        if len(calls) == 3:
            raise OSError("made up for the test")
        merge(table, writes)

    monkeypatch.setattr(state.WindowStateTable, "merge", fail_third)
    with pytest.raises(OSError):
        batch_jobs.upsert_window_state(spark, sf0001, scratch_dir + "/state")
    again = batch_jobs.upsert_window_state(spark, sf0001, scratch_dir + "/state").toPandas()
    assert_same_rows(again, batch_jobs.current_window_state(spark, sf0001).toPandas())
    assert sum(calls[:2]) + sum(calls[3:]) == spark.read.parquet(f"{sf0001}/processed_windows.parquet").count()
