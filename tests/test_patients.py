"""Patient views and alert follow-up: against DuckDB statements, and their own laws."""

from __future__ import annotations

import hashlib
import hmac
import os

import pytest

from tests.frames import assert_same_rows, duck
from vitalwatch.operators import allclear, patients, receipts, tuning
from vitalwatch.plans import batch_jobs

CASES = {
    "monitoring_gaps": (batch_jobs.monitoring_gaps, patients.MONITORING_GAPS_SQL),
    "abnormal_episodes": (batch_jobs.abnormal_episodes, patients.ABNORMAL_EPISODES_SQL),
    "episode_alert_delay": (batch_jobs.episode_alert_delay, patients.EPISODE_ALERT_DELAY_SQL),
    "abrupt_excursions": (batch_jobs.abrupt_excursions, patients.ABRUPT_EXCURSIONS_SQL),
    "compare_alert_thresholds": (batch_jobs.compare_alert_thresholds, tuning.COMPARED_THRESHOLDS_SQL),
    "vitals_by_age_group": (batch_jobs.vitals_by_age_group, patients.VITALS_BY_AGE_GROUP_SQL),
    "alert_delivery_report": (batch_jobs.alert_delivery_report, receipts.DELIVERY_REPORT_SQL),
    "resend_undelivered_alerts": (batch_jobs.resend_undelivered_alerts, receipts.UNDELIVERED_ALERTS_SQL),
    "withdraw_false_alarms": (batch_jobs.withdraw_false_alarms, allclear.FALSE_ALARMS_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, request, name, folder):
    data = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same_rows(job(spark, data).toPandas(), duck(data).sql(sql).df())


def test_second_run_sends_only_what_failed(spark, sf001, scratch_dir):
    log = os.path.join(scratch_dir, "receipts")

    def sender(alert_id, subject, message):
        if alert_id < "8":
            raise OSError("made up for the test")
        return "ok-" + alert_id

    first = {r.alert_id: r.attempts for r in batch_jobs.resend_undelivered_alerts(spark, sf001, sender, log).collect()}
    second = {r.alert_id: r.attempts for r in batch_jobs.resend_undelivered_alerts(spark, sf001, sender, log).collect()}
    assert second == {a: n + 1 for a, n in first.items() if a < "8"}
    assert 0 < len(second) < len(first)


def test_all_clears_go_out_once_for_the_same_alerts(spark, sf001, scratch_dir):
    log = os.path.join(scratch_dir, "all-clears")

    def sender(alert_id, subject, message):
        if alert_id < "8":
            raise OSError("made up for the test")
        return "ok"

    alarms = batch_jobs.withdraw_false_alarms(spark, sf001, sender, log)
    tried = spark.read.parquet(log).toPandas()
    assert len(tried) == tried["alert_id"].nunique() == alarms.count()
    assert 0 < tried["delivered"].sum() < len(tried)
    assert batch_jobs.withdraw_false_alarms(spark, sf001, None, log).count() == len(tried)
    sent = spark.read.parquet(log).where("delivered").toPandas()
    assert sorted(sent["alert_id"]) == sorted(tried["alert_id"])
    allclear.withdraw(alarms.withColumn("alerts", alarms["alerts"] + 1), log)
    assert spark.read.parquet(log).where("delivered").count() == 2 * len(tried)


def test_an_abnormal_window_at_the_same_time_keeps_its_neighbours_alarms(spark):
    day = "2025-06-02 12:"
    windows = spark.createDataFrame(
        [
            ("P1", None, day + "00:00", day + "05:00", False), ("P1", "adult", day + "04:00", day + "09:00", True),
            ("P1", None, day + "09:00", day + "14:00", False), ("P2", "adult", day + "00:00", day + "05:00", False),
            ("P3", "adult", day + "00:00", day + "05:00", False),
        ],
        "patient_id string, age_group string, window_start string, window_end string, is_anomaly boolean",
    )
    alerts = [("a", "P1", None, "00:00", "m"), ("b", "P1", None, "09:00", "m"), ("b", "P1", None, "09:00", "m"), ("c", "P2", "adult", "00:00", None), ("d", "P2", None, "00:00", "m")]
    log = spark.createDataFrame([(i, None, 1, p, g, day + s, m, None) for i, p, g, s, m in alerts], receipts.RECEIPTS)
    found = allclear.false_alarms(windows, log).collect()
    assert [(r.patient_id, r.window_start.minute, r.alerts) for r in found] == [("P1", 9, 1)]
    assert allclear.false_alarms(windows.limit(0), log).count() == allclear.false_alarms(windows, log.limit(0)).count() == 0


def test_export_hides_patients_and_keeps_them_linkable(spark, sf0001):
    secret = b"made up for the test"
    current = batch_jobs.current_window_state(spark, sf0001).toPandas()
    found = batch_jobs.export_deidentified_windows(spark, sf0001, secret).toPandas()
    keys = {hmac.new(secret, p.encode(), hashlib.sha256).hexdigest() for p in current["patient_id"]}
    assert set(found["subject_key"]) == keys and len(found) == len(current)
    assert (found.groupby("subject_key")["minutes_since_first"].min() == 0).all()
    assert not found.duplicated(["subject_key", "age_group", "minutes_since_first"]).any()
    assert not {"patient_id", "window_start", "window_end", "processed_at", "batch_id"} & set(found.columns)
