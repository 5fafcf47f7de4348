"""Batch jobs against DuckDB statements of the same queries at sf0.01."""

from __future__ import annotations

import pytest

from tests.frames import assert_same_rows, duck
from vitalwatch.operators import clean, output, reports, rules, windows
from vitalwatch.plans import batch_jobs
from vitalwatch.sources import messages as message_sources

CASES = {
    "parse_event_time": (batch_jobs.parse_event_time, f"SELECT * FROM ({clean.PARSED_READINGS_SQL}) p"),
    "drop_missing_key": (batch_jobs.drop_missing_key, clean.DROP_MISSING_KEY_SQL),
    "drop_missing_time": (batch_jobs.drop_missing_time, clean.DROP_MISSING_TIME_SQL),
    "null_out_of_range": (batch_jobs.null_out_of_range, clean.NULL_OUT_OF_RANGE_SQL),
    "clean_readings": (batch_jobs.clean_readings, clean.CLEAN_READINGS_SQL),
    "clean_readings_without_ranges": (
        batch_jobs.clean_readings_without_ranges,
        clean.CLEAN_READINGS_WITHOUT_RANGES_SQL,
    ),
    "window_metrics": (batch_jobs.window_metrics, windows.WINDOW_METRICS_SQL),
    "window_metrics_with_ranges": (batch_jobs.window_metrics_with_ranges, windows.WINDOW_METRICS_WITH_RANGES_SQL),
    "tumbling_window_metrics": (batch_jobs.tumbling_window_metrics, windows.TUMBLING_WINDOW_METRICS_SQL),
    "apply_rules": (batch_jobs.apply_rules, rules.APPLY_RULES_SQL),
    "apply_rules_short": (batch_jobs.apply_rules_short, rules.APPLY_RULES_SHORT_SQL),
    "apply_rules_legacy_nulls": (batch_jobs.apply_rules_legacy_nulls, rules.APPLY_RULES_LEGACY_NULLS_SQL),
    "rule_tachycardia": (batch_jobs.rule_tachycardia, rules.RULE_TACHYCARDIA_SQL),
    "rule_bradycardia": (batch_jobs.rule_bradycardia, rules.RULE_BRADYCARDIA_SQL),
    "rule_hyperglycemia": (batch_jobs.rule_hyperglycemia, rules.RULE_HYPERGLYCEMIA_SQL),
    "rule_hypoglycemia": (batch_jobs.rule_hypoglycemia, rules.RULE_HYPOGLYCEMIA_SQL),
    "rule_hypertension": (batch_jobs.rule_hypertension, rules.RULE_HYPERTENSION_SQL),
    "rule_hypoxia": (batch_jobs.rule_hypoxia, rules.RULE_HYPOXIA_SQL),
    "abnormal_windows": (batch_jobs.abnormal_windows, rules.ABNORMAL_WINDOWS_SQL),
    "rule_label_counts": (batch_jobs.rule_label_counts, rules.RULE_LABEL_COUNTS_SQL),
    "patient_abnormal_summary": (batch_jobs.patient_abnormal_summary, rules.PATIENT_ABNORMAL_SUMMARY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf001, name):
    job, sql = CASES[name]
    actual = job(spark, sf001).toPandas()
    expected = duck(sf001).sql(sql).df()
    assert_same_rows(actual, expected)


REPORT_CASES = {
    "reading_quality_counts": (batch_jobs.reading_quality_counts, reports.READING_QUALITY_COUNTS_SQL),
    "age_group_conflicts": (batch_jobs.age_group_conflicts, reports.AGE_GROUP_CONFLICTS_SQL),
    "injected_anomaly_counts": (batch_jobs.injected_anomaly_counts, reports.INJECTED_ANOMALY_COUNTS_SQL),
    "detection_vs_injected": (batch_jobs.detection_vs_injected, reports.DETECTION_VS_INJECTED_SQL),
}


@pytest.mark.parametrize("name", sorted(REPORT_CASES))
def test_report_matches_duckdb(spark, sf001, name):
    job, sql = REPORT_CASES[name]
    actual = job(spark, sf001).toPandas()
    expected = duck(sf001).sql(sql).df()
    assert_same_rows(actual, expected)


MESSAGE_CASES = {
    "decode_messages": (batch_jobs.decode_messages, message_sources.DECODE_MESSAGES_SQL),
    "quarantine_bad_messages": (batch_jobs.quarantine_bad_messages, message_sources.QUARANTINE_BAD_MESSAGES_SQL),
    "read_landed_readings": (batch_jobs.read_landed_readings, message_sources.READ_LANDED_READINGS_SQL),
}


@pytest.mark.parametrize("name", sorted(MESSAGE_CASES))
def test_messages_match_duckdb(spark, sf001, name):
    job, sql = MESSAGE_CASES[name]
    actual = job(spark, sf001).toPandas()
    expected = duck(sf001).sql(sql).df()
    assert_same_rows(actual, expected)
