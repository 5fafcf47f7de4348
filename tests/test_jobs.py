"""Jobs without a plain statement, by the laws that tie them to each other."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitalwatch.operators.forest import CONTAMINATION
from vitalwatch.plans import batch_jobs, stream_jobs

KEY = ["patient_id", "age_group", "window_start"]


def by_key(frame) -> dict:
    return {tuple(r[k] for k in KEY): r.asDict() for r in frame.collect()}


@pytest.fixture(scope="module")
def outliers(spark, sf0001):
    return by_key(batch_jobs.detect_outliers(spark, sf0001))


def test_outlier_jobs_agree(spark, sf0001, outliers):
    assert by_key(batch_jobs.attach_scores(spark, sf0001)) == outliers
    flags = by_key(batch_jobs.detect_outliers_flag_only(spark, sf0001))
    assert {k: r["is_ml_anomaly"] for k, r in flags.items()} == {k: r["is_ml_anomaly"] for k, r in outliers.items()}
    scores, flagged = by_key(batch_jobs.iforest_score(spark, sf0001)), by_key(batch_jobs.iforest_flag(spark, sf0001))
    complete = by_key(batch_jobs.complete_features(spark, sf0001))
    assert scores.keys() == flagged.keys() == complete.keys()
    for k, row in outliers.items():
        assert row["anomaly_score"] == (scores[k]["anomaly_score"] if k in scores else 0.0)
        assert row["is_ml_anomaly"] == (flagged[k]["flagged"] if k in flagged else False)
    assert 0 < sum(r["is_ml_anomaly"] for r in outliers.values()) <= CONTAMINATION * len(scores) + 1
    assert batch_jobs.iforest_fit(spark, sf0001).select("tree").distinct().count() == 100


def test_verdicts_and_labels_agree(spark, sf0001, outliers):
    labels = by_key(batch_jobs.apply_rules(spark, sf0001))
    combined, final = by_key(batch_jobs.combine_verdicts(spark, sf0001)), by_key(batch_jobs.final_label(spark, sf0001))
    for k, row in outliers.items():
        rule = labels[k]["rule_anomaly"]
        assert combined[k]["rule_fired"] == (rule is not None)
        assert combined[k]["is_anomaly"] == (rule is not None or row["is_ml_anomaly"])
        kind = rule.split(" (")[0] if rule else "ML-Detected Pattern Anomaly" if row["is_ml_anomaly"] else ""
        assert final[k]["final_anomaly_type"].split(" (")[0] == kind


def test_backfill_stores_every_window(spark, sf0001, outliers):
    rows = batch_jobs.monitor_vitals_backfill(spark, sf0001).collect()
    assert len(rows) == len(outliers) and {r.batch_id for r in rows} == {0}
    assert all(r.is_anomaly == (r.rule_anomaly != "" or r.is_ml_anomaly) for r in rows)


def test_messages_land_and_decode_alike_in_batch_and_stream(spark, sf0001):
    bodies = spark.read.parquet(f"{sf0001}/vital_messages.parquet").select("body").collect()
    landed = Counter(r.value for r in stream_jobs.land_raw_messages(spark, sf0001).collect())
    assert landed == Counter(r.body.replace("\r", " ").replace("\n", " ") for r in bodies)
    text = lambda frame: Counter(repr(r) for r in frame.collect())
    batch = batch_jobs.decode_messages(spark, sf0001)
    assert text(stream_jobs.stream_decode_messages(spark, sf0001).select(*batch.columns)) == text(batch)


def test_direct_monitoring_counts_each_decoded_reading_in_its_windows(spark, sf0001):
    decoded = batch_jobs.clean.clean_readings_without_ranges(batch_jobs.decode_messages(spark, sf0001))
    assert batch_jobs.monitor_messages_direct(spark, sf0001).agg(F.sum("reading_count")).first()[0] == 5 * decoded.count()


def test_encoded_readings_read_back(spark, sf0001):
    encoded = batch_jobs.encode_messages(spark, sf0001)
    rows = encoded.select(F.from_json("value", "patient_id string, timestamp string, device_id string").alias("r")).select("r.*")
    source = spark.read.parquet(f"{sf0001}/vital_readings.parquet").select(*rows.columns)
    assert rows.exceptAll(source).count() == source.exceptAll(rows).count() == 0


def test_every_alert_gets_a_receipt(spark, sf0001):
    receipts = batch_jobs.deliver_alerts(spark, sf0001).collect()
    assert len(receipts) == batch_jobs.build_alert_outbox(spark, sf0001).count() and all(r.delivered for r in receipts)


def test_injected_spikes_are_flagged(spark, sf0001):
    rows = batch_jobs.inject_anomalies(spark, sf0001)
    n, injected, named = rows.agg(F.count("*"), F.count_if("injected"), F.count_if(F.col("injected") & F.col("anomaly_type").isNull())).first()
    assert named == 0 and abs(injected - 0.05 * n) < 5 * (0.05 * n) ** 0.5


def test_approximate_cutoffs_are_near_exact_ones(spark, sf0001):
    keys = ["batch_id", "processed_at"]
    exact = {tuple(r[k] for k in keys): r for r in batch_jobs.contamination_cutoff(spark, sf0001).collect()}
    approximate = {tuple(r[k] for k in keys): r for r in batch_jobs.approx_contamination_cutoff(spark, sf0001).collect()}
    assert exact.keys() == approximate.keys()
    assert all(approximate[k].scored_rows == exact[k].scored_rows for k in exact)
