"""Batch jobs over a data folder holding the monitor's tables.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds ``vital_readings.parquet``,
``vital_messages.parquet``, ``processed_windows.parquet`` and ``monitor_settings.parquet``.
A job reads whole tables and returns a lazy DataFrame; nothing is collected except the
fixed-size settings table.
"""

from __future__ import annotations

from collections.abc import Callable
from secrets import token_bytes

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.config import MonitorSettings
from vitalwatch.operators import alerts, allclear, clean, forecast, forest, inject, lateness, output, patients, quantiles, receipts, reports, rules, state, tuning, verdicts, windows
from vitalwatch.operators.history import ReadingsHistory
from vitalwatch.plans import monitor
from vitalwatch.sources import landing, messages
from vitalwatch.schema import PROCESSED_COLUMNS
from vitalwatch.session import materialize, new_work_dir, use_utc
from vitalwatch.sources import tables

READING_OUTPUT = [
    "patient_id",
    "age_group",
    "heart_rate",
    "bp_systolic",
    "bp_diastolic",
    "glucose",
    "spo2",
    "timestamp",
    "device_id",
    "anomaly_type",
    "source_file",
    "landed_at",
]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.vital_readings(spark, data_dir)


def _windows(spark: SparkSession, data_dir: str, ranges=None) -> DataFrame:
    settings = tables.monitor_settings(spark, data_dir)
    cleaned = clean.clean_readings(_readings(spark, data_dir), ranges=ranges)
    return windows.window_metrics(cleaned, settings)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    settings = tables.monitor_settings(spark, data_dir)
    return rules.apply_rules(_windows(spark, data_dir), settings)


# Cleaning ------------------------------------------------------------------------------


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with ``event_time`` parsed from its timestamp text (NULL if invalid)."""
    return clean.parse_event_time(_readings(spark, data_dir)).select(*READING_OUTPUT, "event_time")


def drop_missing_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that carry a patient id."""
    return clean.drop_missing_key(_readings(spark, data_dir)).select(*READING_OUTPUT)


def drop_missing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose timestamp parses, with their event time."""
    return clean.drop_missing_time(_readings(spark, data_dir)).select(*READING_OUTPUT, "event_time")


def null_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading, impossible heart rate, systolic and glucose values nulled."""
    return clean.null_out_of_range(_readings(spark, data_dir)).select(*READING_OUTPUT)


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with key and valid time, NaN and impossible vitals nulled."""
    return clean.clean_readings(_readings(spark, data_dir)).select(*READING_OUTPUT, "event_time")


def clean_readings_without_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor's own cleanup: key and time required, NaN vitals nulled, no range check."""
    return clean.clean_readings_without_ranges(_readings(spark, data_dir)).select(
        *READING_OUTPUT, "event_time"
    )


# Windows -------------------------------------------------------------------------------


def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding-window means, count and peaks per patient and age group."""
    return _windows(spark, data_dir)


def window_metrics_with_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window metrics after impossible values were nulled."""
    return _windows(spark, data_dir, ranges=clean.DEFAULT_RANGES)


def tumbling_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window metrics over non-overlapping windows of the configured length."""
    settings = tables.monitor_settings(spark, data_dir)
    cleaned = clean.clean_readings_without_ranges(_readings(spark, data_dir))
    return windows.tumbling_window_metrics(cleaned, settings)


# Rules ---------------------------------------------------------------------------------

RULE_KEY = ["patient_id", "age_group", "window_start", "rule_anomaly"]


def apply_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window with the label of its first firing threshold rule (NULL if none)."""
    return _labelled(spark, data_dir).select(*RULE_KEY)


def apply_rules_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule cascade with the short, unit-less labels."""
    settings = tables.monitor_settings(spark, data_dir)
    return rules.apply_rules_short(_windows(spark, data_dir), settings).select(*RULE_KEY)


def apply_rules_legacy_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule cascade with missing means imputed as the original monitor did."""
    settings = tables.monitor_settings(spark, data_dir)
    return rules.apply_rules_legacy_nulls(_windows(spark, data_dir), settings).select(*RULE_KEY)


def _breaking(kind: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        settings = tables.monitor_settings(spark, data_dir)
        return rules.windows_breaking(_windows(spark, data_dir), kind, settings)

    job.__name__ = "rule_" + kind.lower().replace(" ", "_")
    job.__doc__ = f"Windows the {kind} rule labels, whatever other rules say."
    return job


rule_tachycardia = _breaking("Tachycardia")
rule_bradycardia = _breaking("Bradycardia")
rule_hyperglycemia = _breaking("Hyperglycemia")
rule_hypoglycemia = _breaking("Hypoglycemia")
rule_hypertension = _breaking("Hypertensive Crisis")
rule_hypoxia = _breaking("Hypoxia")


def abnormal_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule-labelled window with its end, reading count and label."""
    return (
        _labelled(spark, data_dir)
        .where(F.col("rule_anomaly").isNotNull())
        .select("patient_id", "age_group", "window_start", "window_end", "reading_count", "rule_anomaly")
    )


def rule_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows labelled by each of the six rules."""
    return reports.rule_label_counts(_labelled(spark, data_dir))


def patient_abnormal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient and rule kind: abnormal windows, first and last window start."""
    return reports.patient_abnormal_summary(abnormal_windows(spark, data_dir))


# Reports -------------------------------------------------------------------------------


def reading_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of missing keys, bad times, NaN and impossible vitals in the raw zone."""
    return reports.reading_quality_counts(_readings(spark, data_dir))


def age_group_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose readings carry more than one age group."""
    return reports.age_group_conflicts(clean.clean_readings_without_ranges(_readings(spark, data_dir)))


def injected_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injected spike readings and their patients, per spike kind."""
    return reports.injected_anomaly_counts(_readings(spark, data_dir))


def detection_vs_injected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injected spikes lying in a rule-labelled window, and in one of the matching rule."""
    settings = tables.monitor_settings(spark, data_dir)
    cleaned = clean.clean_readings_without_ranges(_readings(spark, data_dir))
    labelled = rules.apply_rules(windows.window_metrics(cleaned, settings), settings)
    return reports.detection_vs_injected(cleaned, labelled, settings)


# Outlier model -------------------------------------------------------------------------

KEY = ["patient_id", "age_group", "window_start"]


def complete_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows with all five vital means: the outlier model's feature matrix."""
    return forest.complete_features(_windows(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the five means over the complete windows (population deviation)."""
    return forest.standardize_features(_windows(spark, data_dir))


def min_rows_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the batch has enough complete windows for the outlier model."""
    return forest.min_rows_guard(_windows(spark, data_dir))


def iforest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted 100-tree forest (seed 42) as a table of nodes."""
    windows_df = _windows(spark, data_dir)
    stats = forest.feature_stats(windows_df)
    if stats.n < forest.MIN_ROWS:
        return spark.createDataFrame([], forest.NODE_SCHEMA)
    scaled = windows_df.where(forest.is_complete()).select(*KEY, *stats.z_columns())
    return forest.fit_forest_nodes(scaled, stats.n)


def iforest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier score of every complete window (more negative is more abnormal)."""
    return forest.iforest_scores(_windows(spark, data_dir))


def iforest_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored window flagged when its score is below the batch's 5% cutoff."""
    return forest.flag_scores(forest.iforest_scores(_windows(spark, data_dir)))


def detect_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest verdict and score of every window, all windows one batch."""
    return forest.detect_outliers(_windows(spark, data_dir)).select(*KEY, "is_ml_anomaly", "anomaly_score")


def detect_outliers_flag_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest verdict of every window, without the score."""
    return forest.detect_outliers(_windows(spark, data_dir)).select(*KEY, "is_ml_anomaly")


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of the scored windows joined back onto every window, defaults elsewhere."""
    windows_df = _windows(spark, data_dir)
    flagged = forest.flag_scores(forest.iforest_scores(windows_df))
    return forest.attach_scores(windows_df, flagged).select(*KEY, "is_ml_anomaly", "anomaly_score")


def _verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    settings = tables.monitor_settings(spark, data_dir)
    return rules.apply_rules(forest.detect_outliers(_windows(spark, data_dir)), settings)


def combine_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule verdict, forest verdict and their OR for every window."""
    return verdicts.combine_verdicts(_verdicts(spark, data_dir)).select(
        *KEY, "rule_fired", "is_ml_anomaly", "is_anomaly"
    )


def final_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """One final label per window: rule label, else the outlier label, else empty."""
    return verdicts.final_label(_verdicts(spark, data_dir)).select(*KEY, "final_anomaly_type")


# Output layout -------------------------------------------------------------------------

AUDIT_CLOCK = "2025-06-09T00:00:00.000001"
AUDIT_BATCH = 7


def add_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window stamped with one fixed processing time and batch number."""
    return output.add_audit_columns(_windows(spark, data_dir), AUDIT_CLOCK, AUDIT_BATCH).select(
        *KEY, "processed_at", "batch_id"
    )


def to_output_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window metrics and rule label in the processed layout (text bounds, '' for none)."""
    return output.to_output_layout(_labelled(spark, data_dir))


# Processed changelog -------------------------------------------------------------------


def _processed(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.processed_windows(spark, data_dir)


def select_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed records marked anomalous, replays included."""
    return verdicts.select_anomalies(_processed(spark, data_dir))


def alert_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject line of the alert of each anomalous processed record."""
    return alerts.alert_subject(_processed(spark, data_dir))


def render_alert_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full caregiver alert of each anomalous processed record."""
    settings = tables.monitor_settings(spark, data_dir)
    return alerts.render_alert_full(_processed(spark, data_dir), settings)


def render_alert_brief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brief alert of the standalone publisher for each anomalous processed record."""
    return alerts.render_alert_brief(_processed(spark, data_dir))


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of each written micro-batch."""
    return output.batch_metrics(_processed(spark, data_dir))


def _scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _processed(spark, data_dir).where(F.col("anomaly_score") != 0.0)


def contamination_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per write, the exact interpolated 5th percentile of its scores."""
    return quantiles.exact_percentile(
        _scored_rows(spark, data_dir), "anomaly_score", forest.CONTAMINATION, ["batch_id", "processed_at"],
        count_out="scored_rows",
    )


def approx_contamination_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per write, an approximate 5th-percentile score cutoff in bounded memory."""
    return quantiles.approx_percentile(
        _scored_rows(spark, data_dir), "anomaly_score", forest.CONTAMINATION, ["batch_id", "processed_at"],
        count_out="scored_rows",
    )


def current_window_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest revision of every window in the processed changelog."""
    return state.current_window_state(_processed(spark, data_dir))


def build_alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert outbox, persisted as Parquet in the checkpoint folder and read back."""
    settings = tables.monitor_settings(spark, data_dir)
    outbox = alerts.build_alert_outbox(_processed(spark, data_dir), settings)
    path = new_work_dir(spark, "alert-outbox")
    alerts.write_outbox(outbox, path)
    return alerts.read_outbox(spark, path)


def deliver_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery receipts of every outbox alert, sent through the executor-log sender."""
    return alerts.deliver_alerts(build_alert_outbox(spark, data_dir))


def write_processed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed table as written write by write with dynamic partition overwrite.

    Applying writes in ``processed_at`` order, each replacing the (window_date, batch_id)
    partitions it touches, leaves in every partition the rows of the latest write that has
    rows there.  That set is computed in one pass (a grouped max joined back on the
    partition key) and written once with dynamic overwrite.
    """
    processed = _processed(spark, data_dir).withColumn(
        "window_date", output.window_date(F.col("window_start"))
    )
    latest = processed.groupBy("window_date", "batch_id").agg(F.max("processed_at").alias("_latest"))
    surviving = processed.join(latest, ["window_date", "batch_id"]).where(
        F.col("processed_at") == F.col("_latest")
    )
    path = new_work_dir(spark, "processed")
    output.write_processed(surviving.select(*PROCESSED_COLUMNS), path)
    return output.read_processed(spark, path)


def upsert_window_state(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge the processed writes into a persistent current-state table, in batch order.

    Writes are merged in consecutive ranges of batch numbers, oldest first; the table after
    the last merge equals the current window state.  A further run with the same ``path`` goes on
    after the last write that was merged.
    """
    processed = _processed(spark, data_dir)
    table = state.WindowStateTable(spark, path or new_work_dir(spark, "window-state"))
    if last := table.last_merged():
        same, newer = F.col("batch_id") == last[0], F.col("batch_id") > last[0]
        processed = processed.where(newer | same & (F.col("processed_at") > last[1]))
    bounds = processed.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")).first()
    if bounds["lo"] is not None:
        step = max(1, (bounds["hi"] - bounds["lo"] + 1 + 3) // 4)
        for start in range(bounds["lo"], bounds["hi"] + 1, step):
            table.merge(processed.where(F.col("batch_id").between(start, start + step - 1)))
    return table.read()


# Messages and the raw zone -------------------------------------------------------------


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.vital_messages(spark, data_dir)


def decode_messages(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed readings of every accepted message; rejects are written to the new folder ``quarantine``."""
    judged = materialize(messages.judged_messages(_messages(spark, data_dir)), "judged-messages")
    decoded, rejected = messages.parted(judged)
    rejected.write.parquet(quarantine or new_work_dir(spark, "quarantine") + "/messages")
    return decoded


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose bodies cannot be decoded as a reading object."""
    return messages.quarantine_bad_messages(_messages(spark, data_dir))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading as one JSON text message with all ten fields."""
    return messages.encode_messages(_readings(spark, data_dir))


def land_messages_batch(spark: SparkSession, data_dir: str) -> str:
    """Land every message body as JSON Lines text into a fresh raw folder; returns it."""
    raw = new_work_dir(spark, "raw-zone")
    landing.land_raw_batch(_messages(spark, data_dir), raw)
    return raw


def read_landed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the messages, then scan the raw zone with the reading schema, one row per line."""
    return landing.read_landed_readings(spark, land_messages_batch(spark, data_dir))


def monitor_messages_direct(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Decode, clean, window and label messages without landing them; rejects go to the new folder ``quarantine``."""
    settings = tables.monitor_settings(spark, data_dir)
    cleaned = clean.clean_readings_without_ranges(decode_messages(spark, data_dir, quarantine))
    return rules.apply_rules(windows.window_metrics(cleaned, settings), settings)


def inject_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with about 5% overwritten by labelled spikes (seed 42), flagged ``injected``."""
    return inject.inject_anomalies(_readings(spark, data_dir).select(*READING_OUTPUT), seed=42)


def monitor_vitals_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitor over all landed readings as one batch; writes the table and the outbox."""
    settings = tables.monitor_settings(spark, data_dir)
    cleaned = clean.clean_readings_without_ranges(_readings(spark, data_dir))
    window_rows = windows.window_metrics(cleaned, settings)
    processed = monitor.process_windows(window_rows, settings, output.clock_text(), 0)
    root = new_work_dir(spark, "monitor-backfill")
    monitor.write_batch(processed, settings, root + "/processed", root + "/outbox", 0)
    return output.read_processed(spark, root + "/processed").drop("window_date")


def replayed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro-batches of the processed changelog written more than once, and whether alike."""
    return output.replayed_batches(_processed(spark, data_dir))


# Late readings -------------------------------------------------------------------------


def _admitted(spark: SparkSession, data_dir: str) -> tuple[DataFrame, MonitorSettings]:
    """Cleaned readings with the micro-batch that admits them and the watermark they meet."""
    settings = tables.monitor_settings(spark, data_dir)
    readings = _readings(spark, data_dir)
    return lateness.marked(clean.clean_readings_without_ranges(readings), lateness.admission(readings), settings), settings


def _tasks(spark: SparkSession, data_dir: str) -> int:
    """Tasks for the windows of all readings; Parquet keeps the number of rows, so none are read to count them."""
    return lateness.tasks_for(tables.stored(spark, data_dir, "vital_readings"))


def late_readings_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which readings the streaming monitor leaves out of which windows because they land too late."""
    return lateness.dropped_pairs(*_admitted(spark, data_dir))


def window_metrics_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the streaming monitor's window metrics are off for want of late readings."""
    return lateness.metrics_drift(lateness.compared_metrics(*_admitted(spark, data_dir), _tasks(spark, data_dir)))


def window_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the streaming monitor knew about each window after each micro-batch that changed it."""
    return lateness.window_changelog(*_admitted(spark, data_dir), _tasks(spark, data_dir))


def repair_late_windows(spark: SparkSession, data_dir: str, results: str | None = None, outbox: str | None = None) -> DataFrame:
    """Recompute the windows that lost late readings, store them, and alert on those that turn out abnormal.

    ``results`` is the folder of the monitor's window metrics by date; where it is None or holds nothing yet, it is
    filled first with what the monitor leaves.  ``outbox`` gets the alerts.
    """
    readings, settings = _admitted(spark, data_dir)
    compared = materialize(lateness.compared_metrics(readings, settings, _tasks(spark, data_dir)), "compared-windows")
    damaged = lateness.damaged_windows(compared, settings)
    results = results or new_work_dir(spark, "window-results")
    if not lateness.has_results(spark, results):
        lateness.write_results(lateness.live_results(compared), results)
    lateness.repair(damaged, results, outbox or new_work_dir(spark, "repair-alerts"), settings)
    return damaged


def build_readings_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """All readings without redelivered copies; a further run with the same ``path`` takes in new files only."""
    history = ReadingsHistory(spark, path or new_work_dir(spark, "readings-history"))
    history.take_in(_readings(spark, data_dir))
    return history.read()


# Forecasts -----------------------------------------------------------------------------


def forecasts(window_rows: DataFrame, settings: MonitorSettings, model_path: str | None = None) -> DataFrame:
    """How likely each later window is followed by an abnormal one, learned from the earlier windows."""
    spark = window_rows.sparkSession
    pairs = materialize(forecast.following_pairs(window_rows, settings), "window-pairs")
    end = forecast.training_end(pairs)
    early = pairs.where(F.col("window_start") <= end)
    if early.isEmpty():
        return pairs.select(*KEY, "abnormal_next", F.lit(None).cast("double").alias("probability"))
    model = forecast.fit(early, settings)
    model.save(model_path or new_work_dir(spark, "forecast-model"))
    return forecast.scored(pairs.where(F.col("window_start") > end), model, settings).select(*KEY, "abnormal_next", "probability")


def forecast_abnormal_windows(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Early warning: which patients' next five minutes are likely to be abnormal.

    The fitted model is saved in the new folder ``model_path``.
    """
    return forecasts(tumbling_window_metrics(spark, data_dir), tables.monitor_settings(spark, data_dir), model_path)


# Patients over time, and what became of alerts ------------------------------------------


def monitoring_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """When patients went without any reading for longer than a window."""
    settings = tables.monitor_settings(spark, data_dir)
    cleaned = clean.clean_readings_without_ranges(_readings(spark, data_dir))
    return patients.monitoring_gaps(cleaned, settings.window_seconds)


def abnormal_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's lasting problems, one row for each instead of one per window."""
    return patients.abnormal_episodes(current_window_state(spark, data_dir))


def episode_alert_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long it took until a caregiver was told of each lasting problem, if ever."""
    return patients.episode_alert_delay(current_window_state(spark, data_dir), tables.alert_receipts(spark, data_dir))


def abrupt_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows far from the patient's own history, which thresholds shared by all patients miss."""
    return patients.abrupt_excursions(clean.clean_readings(_readings(spark, data_dir)), tables.monitor_settings(spark, data_dir))


def compare_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each alert threshold would flag if it were stricter or laxer."""
    cleaned = clean.clean_readings_without_ranges(_readings(spark, data_dir))
    return tuning.compared_thresholds(cleaned, tables.monitor_settings(spark, data_dir))


def vitals_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each vital sign is distributed in each age group, to judge the alert thresholds."""
    values = patients.vital_values(clean.clean_readings(_readings(spark, data_dir)))
    return patients.vitals_by_age_group(materialize(values, "vital-values"))


def export_deidentified_windows(
    spark: SparkSession, data_dir: str, secret: bytes | None = None, path: str | None = None
) -> DataFrame:
    """Window records for research, written as Parquet to the new folder ``path`` and read back.

    Subject keys are the same in every export with the same ``secret``.  Without one, a random
    secret is used and forgotten, so the export can't be linked with any other.
    """
    path = path or new_work_dir(spark, "deidentified-windows")
    found = patients.deidentified_windows(current_window_state(spark, data_dir), secret or token_bytes(32))
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def alert_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch, how many alerts were built, delivered, failed or never sent."""
    outbox = alerts.build_alert_outbox(_processed(spark, data_dir), tables.monitor_settings(spark, data_dir))
    return receipts.delivery_report(outbox, tables.alert_receipts(spark, data_dir))


def resend_undelivered_alerts(
    spark: SparkSession, data_dir: str, sender: Callable[[str, str, str], str] | None = None, log: str | None = None
) -> DataFrame:
    """Send the alerts that never reached anyone again, and return them with their earlier attempts.

    Receipts are added to the table in the folder ``log``, which is read first: a further run
    with the same folder sends only what is still undelivered.
    """
    log = log or new_work_dir(spark, "alert-receipts")
    spark.createDataFrame([], receipts.RECEIPTS).write.mode("ignore").parquet(log)
    known = tables.alert_receipts(spark, data_dir).unionByName(spark.read.schema(receipts.RECEIPTS).parquet(log))
    outbox = alerts.build_alert_outbox(_processed(spark, data_dir), tables.monitor_settings(spark, data_dir))
    waiting = materialize(receipts.undelivered(outbox, known), "undelivered-alerts")
    receipts.send_again(waiting, sender).write.mode("append").parquet(log)
    return waiting


def withdraw_false_alarms(
    spark: SparkSession, data_dir: str, sender: Callable[[str, str, str], str] | None = None, log: str | None = None
) -> DataFrame:
    """Windows that caregivers were alerted about but that turned out normal; an all-clear is sent for each.

    All-clears are logged in the folder ``log``: a further run with the same folder sends only what is missing.
    """
    settings = tables.monitor_settings(spark, data_dir)
    found = allclear.false_alarms(current_window_state(spark, data_dir), tables.alert_receipts(spark, data_dir), settings.window_seconds)
    alarms = materialize(found, "false-alarms")
    allclear.withdraw(alarms, log or new_work_dir(spark, "all-clears"), sender)
    return alarms
