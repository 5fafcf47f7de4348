"""Validation and detection reports over readings and labelled windows.

Each report is a grouped aggregate whose partial aggregation runs before the exchange, so a
hot key (such as the placeholder patient id) is combined per task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.config import MonitorSettings
from vitalwatch.functions.timeparse import parse_instant
from vitalwatch.operators.clean import CLEAN_READINGS_WITHOUT_RANGES_SQL, DEFAULT_RANGES, PARSED_READINGS_SQL
from vitalwatch.operators.rules import LABELLED_WINDOWS_SQL, RULE_KINDS, rule_kind
from vitalwatch.operators.windows import window_column
from vitalwatch.schema import VITALS

# Which rule kind confirms each kind of injected spike.
SPIKE_RULE = {
    "Arrhythmia": "Tachycardia",
    "Glucose Spike": "Hyperglycemia",
    "Hypertensive Crisis": "Hypertensive Crisis",
}


def reading_quality_counts(readings: DataFrame, ranges=None) -> DataFrame:
    """One row of counts: rows, missing keys, bad times, kept rows and bad vitals among them."""
    ranges = DEFAULT_RANGES if ranges is None else ranges
    has_key = F.col("patient_id").isNotNull()
    has_time = parse_instant(F.col("timestamp")).isNotNull()
    kept = has_key & has_time
    any_nan = F.lit(False)
    for name in VITALS:
        any_nan = any_nan | F.coalesce(F.isnan(name), F.lit(False))

    def out_of_range(name: str):
        low, high = ranges[name]
        value = F.col(name)
        return kept & value.isNotNull() & ~F.isnan(value) & ~value.between(low, high)

    return readings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~has_key).alias("missing_key"),
        F.count_if(has_key & ~has_time).alias("bad_time"),
        F.count_if(kept).alias("kept"),
        F.count_if(kept & any_nan).alias("nan_vitals"),
        F.count_if(out_of_range("heart_rate")).alias("heart_rate_out_of_range"),
        F.count_if(out_of_range("bp_systolic")).alias("bp_systolic_out_of_range"),
        F.count_if(out_of_range("glucose")).alias("glucose_out_of_range"),
    )


def age_group_conflicts(cleaned: DataFrame) -> DataFrame:
    """Patients whose readings carry two or more distinct non-null age groups.

    ``collect_set`` holds at most the handful of distinct age-group spellings per patient,
    so its buffer stays small even for a patient with a third of all readings.
    """
    per_patient = cleaned.groupBy("patient_id").agg(
        F.array_sort(F.collect_set("age_group")).alias("age_groups"),
        F.count(F.lit(1)).alias("readings"),
    )
    return per_patient.where(F.size("age_groups") >= 2)


def injected_anomaly_counts(readings: DataFrame) -> DataFrame:
    """Per spike kind, the labelled readings that reached the raw zone and their patients."""
    return (
        readings.where(F.col("anomaly_type").isNotNull())
        .groupBy("anomaly_type")
        .agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("patient_id").alias("patients"))
    )


def rule_label_counts(labelled: DataFrame, label_col: str = "rule_anomaly") -> DataFrame:
    """Six rows, one per rule kind, with the number of windows it labelled (0 if none).

    One global aggregate of six conditional counts, unpivoted; no join and no shuffle of
    window rows.
    """
    kind = rule_kind(F.col(label_col))
    counts = labelled.agg(*[F.count_if(kind == k).alias(f"k{i}") for i, k in enumerate(RULE_KINDS)])
    pairs = ", ".join(f"'{k}', k{i}" for i, k in enumerate(RULE_KINDS))
    return counts.selectExpr(f"stack({len(RULE_KINDS)}, {pairs}) AS (rule_kind, windows)")


def patient_abnormal_summary(abnormal: DataFrame) -> DataFrame:
    """Per patient and rule kind: labelled windows, first and last window start."""
    return (
        abnormal.withColumn("rule_kind", rule_kind(F.col("rule_anomaly")))
        .groupBy("patient_id", "rule_kind")
        .agg(
            F.count(F.lit(1)).alias("windows"),
            F.min("window_start").alias("first_window_start"),
            F.max("window_start").alias("last_window_start"),
        )
    )


def detection_vs_injected(
    cleaned: DataFrame, labelled: DataFrame, settings: MonitorSettings = MonitorSettings()
) -> DataFrame:
    """How many injected spikes lie in a rule-labelled window, and in one of the matching kind.

    Each spike reading is expanded to its own windows (``length / slide`` rows per reading)
    and equi-joined with the labelled windows on the window key, so the join is a plain
    shuffle join on (patient, age group, window start) and never pairs readings with each
    other.  Both sides are keyed by window start, which spreads a hot patient over many
    keys.  The per-reading result is then reduced with ``max`` flags before counting.
    """
    spikes = (
        cleaned.where(F.col("anomaly_type").isNotNull())
        .select("patient_id", "age_group", "anomaly_type", "event_time")
        .withColumn("reading_id", F.monotonically_increasing_id())
        .withColumn("window", window_column(settings))
        .select(
            "reading_id",
            "patient_id",
            "age_group",
            "anomaly_type",
            F.col("window.start").alias("window_start"),
        )
    )
    flagged = labelled.where(F.col("rule_anomaly").isNotNull()).select(
        "patient_id", "age_group", "window_start", rule_kind(F.col("rule_anomaly")).alias("kind")
    )
    joined = spikes.join(
        flagged,
        (spikes.patient_id.eqNullSafe(flagged.patient_id))
        & (spikes.age_group.eqNullSafe(flagged.age_group))
        & (spikes.window_start == flagged.window_start),
        "left",
    )
    match = F.create_map(*[F.lit(x) for pair in SPIKE_RULE.items() for x in pair])
    per_reading = joined.groupBy("reading_id", "anomaly_type").agg(
        F.max(flagged.kind.isNotNull().cast("int")).alias("in_flagged"),
        F.max(F.coalesce(flagged.kind == match[F.col("anomaly_type")], F.lit(False)).cast("int")).alias(
            "in_matching"
        ),
    )
    return per_reading.groupBy("anomaly_type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("in_flagged").alias("in_flagged_window"),
        F.sum("in_matching").alias("in_matching_window"),
    )


# DuckDB statements of the reports over ``vital_readings`` and ``monitor_settings``.
READING_QUALITY_COUNTS_SQL = f"""
SELECT count(*) AS rows,
  count(*) FILTER (WHERE patient_id IS NULL) AS missing_key,
  count(*) FILTER (WHERE patient_id IS NOT NULL AND event_time IS NULL) AS bad_time,
  count(*) FILTER (WHERE patient_id IS NOT NULL AND event_time IS NOT NULL) AS kept,
  count(*) FILTER (WHERE patient_id IS NOT NULL AND event_time IS NOT NULL AND (isnan(heart_rate)
    OR isnan(bp_systolic) OR isnan(bp_diastolic) OR isnan(glucose) OR isnan(spo2))) AS nan_vitals,
  count(*) FILTER (WHERE patient_id IS NOT NULL AND event_time IS NOT NULL AND NOT isnan(heart_rate)
    AND NOT heart_rate BETWEEN 0 AND 300) AS heart_rate_out_of_range,
  count(*) FILTER (WHERE patient_id IS NOT NULL AND event_time IS NOT NULL AND NOT isnan(bp_systolic)
    AND NOT bp_systolic BETWEEN 0 AND 300) AS bp_systolic_out_of_range,
  count(*) FILTER (WHERE patient_id IS NOT NULL AND event_time IS NOT NULL AND NOT isnan(glucose)
    AND NOT glucose BETWEEN 0 AND 1000) AS glucose_out_of_range
FROM ({PARSED_READINGS_SQL}) p
"""

AGE_GROUP_CONFLICTS_SQL = f"""
SELECT patient_id, list_sort(list_distinct(list(age_group))) AS age_groups, count(*) AS readings
FROM ({CLEAN_READINGS_WITHOUT_RANGES_SQL}) c
GROUP BY patient_id
HAVING count(DISTINCT age_group) >= 2
"""

INJECTED_ANOMALY_COUNTS_SQL = """
SELECT anomaly_type, count(*) AS readings, count(DISTINCT patient_id) AS patients
FROM vital_readings WHERE anomaly_type IS NOT NULL GROUP BY anomaly_type
"""

DETECTION_VS_INJECTED_SQL = f"""
WITH c AS (SELECT row_number() OVER () AS rid, * FROM ({CLEAN_READINGS_WITHOUT_RANGES_SQL}) x
           WHERE anomaly_type IS NOT NULL),
l AS (SELECT patient_id, age_group, window_start, window_end, split_part(rule_anomaly, ' (', 1) AS kind
      FROM ({LABELLED_WINDOWS_SQL}) w WHERE rule_anomaly IS NOT NULL),
per AS (
  SELECT c.rid, c.anomaly_type,
    max(CASE WHEN l.kind IS NOT NULL THEN 1 ELSE 0 END) AS f,
    max(CASE WHEN (c.anomaly_type = 'Arrhythmia' AND l.kind = 'Tachycardia')
              OR (c.anomaly_type = 'Glucose Spike' AND l.kind = 'Hyperglycemia')
              OR (c.anomaly_type = 'Hypertensive Crisis' AND l.kind = 'Hypertensive Crisis')
             THEN 1 ELSE 0 END) AS m
  FROM c LEFT JOIN l ON c.patient_id IS NOT DISTINCT FROM l.patient_id
    AND c.age_group IS NOT DISTINCT FROM l.age_group
    AND c.event_time >= l.window_start AND c.event_time < l.window_end
  GROUP BY c.rid, c.anomaly_type)
SELECT anomaly_type, count(*) AS readings, sum(f) AS in_flagged_window, sum(m) AS in_matching_window
FROM per GROUP BY anomaly_type
"""
