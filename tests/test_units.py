"""Cleaning, rule labels and alert text on rows the tests build."""

from __future__ import annotations

import datetime as dt

import pytest

from vitalwatch.config import MonitorSettings
from vitalwatch.operators import clean, rules
from vitalwatch.schema import READING_SCHEMA

HEALTHY = {"avg_hr": 80.0, "avg_glucose": 100.0, "avg_bp_systolic": 120.0, "avg_bp_diastolic": 80.0, "avg_spo2": 98.0}
WINDOW_SCHEMA = "avg_hr double, avg_glucose double, avg_bp_systolic double, avg_bp_diastolic double, avg_spo2 double"


def _label(spark, change, **kwargs):
    row = dict(HEALTHY, **change)
    frame = spark.createDataFrame([tuple(row[k] for k in HEALTHY)], WINDOW_SCHEMA)
    return rules.apply_rules(frame, MonitorSettings(), **kwargs).first()["rule_anomaly"]


@pytest.mark.parametrize(
    "change, expected",
    [
        ({}, None),
        ({"avg_hr": 120.0}, None),
        ({"avg_hr": 120.04}, "Tachycardia (HR=120.0 bpm)"),
        ({"avg_hr": 120.25}, "Tachycardia (HR=120.2 bpm)"),
        ({"avg_hr": 120.35}, "Tachycardia (HR=120.3 bpm)"),
        ({"avg_hr": 120.45}, "Tachycardia (HR=120.5 bpm)"),
        ({"avg_hr": 49.9}, "Bradycardia (HR=49.9 bpm)"),
        ({"avg_glucose": 1234.56}, "Hyperglycemia (Glucose=1234.6 mg/dL)"),
        ({"avg_glucose": 69.9}, "Hypoglycemia (Glucose=69.9 mg/dL)"),
        ({"avg_bp_systolic": 185.0}, "Hypertensive Crisis (BP=185.0/80.0 mmHg)"),
        ({"avg_spo2": 91.9}, "Hypoxia (SpO2=91.9%)"),
        ({"avg_hr": 160.0, "avg_glucose": 400.0}, "Tachycardia (HR=160.0 bpm)"),
        ({"avg_bp_diastolic": 130.0}, None),
        ({"avg_hr": None}, None),
        ({"avg_hr": float("nan")}, None),
        ({"avg_bp_systolic": 185.0, "avg_bp_diastolic": None}, "Hypertensive Crisis (BP=185.0/n/a mmHg)"),
        ({"avg_hr": 0.0}, "Bradycardia (HR=0.0 bpm)"),
        ({"avg_spo2": 0.0}, "Hypoxia (SpO2=0.0%)"),
        ({"avg_hr": -3.25}, "Bradycardia (HR=-3.2 bpm)"),
    ],
)
def test_rule_labels(spark, change, expected):
    assert _label(spark, change) == expected


def test_short_and_legacy_labels(spark):
    assert _label(spark, {"avg_bp_systolic": 185.0}, rules=rules.SHORT_RULES) == "Hypertensive Crisis (BP=185.0)"
    assert _label(spark, {"avg_hr": None}, missing="impute") == "Bradycardia (HR=0 bpm)"
    assert _label(spark, {"avg_hr": 0.0}, missing="impute") == "Bradycardia (HR=0 bpm)"
    assert _label(spark, {"avg_spo2": 0.0}, missing="impute") is None
    assert (
        _label(spark, {"avg_bp_systolic": 185.0, "avg_bp_diastolic": None}, missing="impute")
        == "Hypertensive Crisis (BP=185.0/0 mmHg)"
    )


def _reading(ts, hr=80.0, sys_=120.0, glucose=100.0, pid="P1"):
    return (pid, "adult", hr, sys_, 80.0, glucose, 98.0, ts, "DEV-P1", None)


def test_event_time_parsing_and_key_filters(spark):
    rows = [
        _reading("2025-06-02T12:00:00+02:00"),
        _reading("  2025-06-02T00:48:06+00:00 "),
        _reading("2025-06-02T00:00:42.885Z"),
        _reading("2025-06-31T00:00:00+00:00"),
        _reading("1748832365"),
        _reading("06/02/2025 00:53:52"),
        _reading(""),
        _reading(None),
        _reading("not-a-time"),
        _reading("2025-06-02 12:00:00Z"),
        _reading("2025-06-02T12:00:00.1234567Z"),
        _reading("2025-06-02T12:00:00Z", pid=None),
        _reading("2025-06-02T12:00:00Z", pid=""),
    ]
    frame = spark.createDataFrame(rows, READING_SCHEMA)
    parsed = [r["event_time"] for r in clean.parse_event_time(frame).collect()]
    assert parsed[:3] == [dt.datetime(2025, 6, 2, 10), dt.datetime(2025, 6, 2, 0, 48, 6), dt.datetime(2025, 6, 2, 0, 0, 42, 885000)]
    assert parsed[3:11] == [None] * 8
    kept = clean.clean_readings(frame).collect()
    assert len(kept) == 4 and sum(r["patient_id"] == "" for r in kept) == 1


def test_ranges_null_and_keep_rows(spark):
    ts = "2025-06-02T12:00:00Z"
    rows = [
        _reading(ts, hr=0.0, sys_=300.0, glucose=1000.0),
        _reading(ts, hr=-0.1, sys_=300.1, glucose=1000.1),
        _reading(ts, hr=float("nan"), sys_=120.0, glucose=float("nan")),
    ]
    frame = spark.createDataFrame(rows, READING_SCHEMA)
    out = clean.clean_readings(frame).collect()
    assert [(r.heart_rate, r.bp_systolic, r.glucose) for r in out] == [
        (0.0, 300.0, 1000.0),
        (None, None, None),
        (None, 120.0, None),
    ]
    unranged = clean.clean_readings_without_ranges(frame).collect()
    assert unranged[1].heart_rate == -0.1 and unranged[2].heart_rate is None


def test_the_mean_of_one_reading_is_that_reading(spark):
    from vitalwatch.operators.windows import tumbling_window_metrics

    values = [72.123456789, 5e12, 1e-7]
    rows = spark.createDataFrame([(f"P{i}", "adult", v, v, v, v, v) for i, v in enumerate(values)], "patient_id string, age_group string, heart_rate double, bp_systolic double, bp_diastolic double, glucose double, spo2 double")
    rows = rows.selectExpr("*", "timestamp'2025-06-02 12:00:00' AS event_time")
    assert [r.avg_hr for r in tumbling_window_metrics(rows).orderBy("patient_id").collect()] == values
