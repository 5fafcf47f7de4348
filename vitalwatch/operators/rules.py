"""Threshold rules on window means.

A rule compares one window mean strictly with a configured threshold.  Rules are tried in
priority order and the first that holds labels the window; the label shows the offending
means rounded to one decimal.  The whole cascade folds into a single ``CASE WHEN``
expression, so it runs in generated code with no Python in the plan.

Missing means are handled in one of two ways:

* ``missing="skip"`` (default): a NULL mean satisfies no test and prints ``n/a``; zero is an
  ordinary measurement.
* ``missing="impute"``: the original monitor's behaviour, kept for parity checks.  A NULL or
  zero heart rate, glucose or pressure mean is taken as the integer 0 (and prints ``0``); a
  NULL or zero SpO2 mean is taken as 100.
"""

from __future__ import annotations

import dataclasses
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwatch.config import MonitorSettings
from vitalwatch.functions.text import not_nan, one_decimal
from vitalwatch.operators.windows import WINDOW_METRICS_SQL


@dataclasses.dataclass(frozen=True)
class Rule:
    """``metric op threshold`` labels a window with ``template``.

    ``template`` names window columns in braces, e.g. ``'Tachycardia (HR={avg_hr} bpm)'``.
    """

    kind: str
    metric: str
    op: str
    threshold_setting: str
    template: str

    def threshold(self, settings: MonitorSettings) -> float:
        return float(getattr(settings, self.threshold_setting))


# The monitor's rules in priority order with their full labels.
MONITOR_RULES = [
    Rule("Tachycardia", "avg_hr", ">", "heart_rate_max", "Tachycardia (HR={avg_hr} bpm)"),
    Rule("Bradycardia", "avg_hr", "<", "heart_rate_min", "Bradycardia (HR={avg_hr} bpm)"),
    Rule("Hyperglycemia", "avg_glucose", ">", "glucose_max", "Hyperglycemia (Glucose={avg_glucose} mg/dL)"),
    Rule("Hypoglycemia", "avg_glucose", "<", "glucose_min", "Hypoglycemia (Glucose={avg_glucose} mg/dL)"),
    Rule(
        "Hypertensive Crisis",
        "avg_bp_systolic",
        ">",
        "bp_systolic_max",
        "Hypertensive Crisis (BP={avg_bp_systolic}/{avg_bp_diastolic} mmHg)",
    ),
    Rule("Hypoxia", "avg_spo2", "<", "spo2_min", "Hypoxia (SpO2={avg_spo2}%)"),
]

# The same tests with the short labels of the standalone helper (no units, no diastolic).
SHORT_LABELS = {
    "Tachycardia": "Tachycardia (HR={avg_hr})",
    "Bradycardia": "Bradycardia (HR={avg_hr})",
    "Hyperglycemia": "Hyperglycemia (Glucose={avg_glucose})",
    "Hypoglycemia": "Hypoglycemia (Glucose={avg_glucose})",
    "Hypertensive Crisis": "Hypertensive Crisis (BP={avg_bp_systolic})",
    "Hypoxia": "Hypoxia (SpO2={avg_spo2}%)",
}
SHORT_RULES = [dataclasses.replace(r, template=SHORT_LABELS[r.kind]) for r in MONITOR_RULES]

RULE_KINDS = [r.kind for r in MONITOR_RULES]

# Under ``missing="impute"``, the value a NULL or zero mean is taken as.
IMPUTED_VALUES = {"avg_hr": 0, "avg_glucose": 0, "avg_bp_systolic": 0, "avg_bp_diastolic": 0, "avg_spo2": 100}


def _operands(metric: str, missing: str) -> tuple[Column, Column]:
    """(value to test, text to print) of one window mean."""
    raw = not_nan(F.col(metric))
    if missing == "skip":
        return raw, one_decimal(raw)
    if missing == "impute":
        stand_in = IMPUTED_VALUES.get(metric, 0)
        imputed = raw.isNull() | (raw == 0)
        value = F.when(imputed, F.lit(float(stand_in))).otherwise(raw)
        text = F.when(imputed, F.lit(str(stand_in))).otherwise(one_decimal(raw))
        return value, text
    raise ValueError(f"missing must be 'skip' or 'impute', not {missing!r}")


def render_template(template: str, text_of) -> Column:
    """A label column from a template whose fields are column names."""
    parts = []
    for literal, field, _, _ in string.Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field:
            parts.append(text_of(field))
    return F.concat(*parts)


def rule_test(rule: Rule, settings: MonitorSettings, missing: str = "skip") -> Column:
    value, _ = _operands(rule.metric, missing)
    threshold = F.lit(rule.threshold(settings))
    return value > threshold if rule.op == ">" else value < threshold


def rule_label(rule: Rule, missing: str = "skip") -> Column:
    return render_template(rule.template, lambda field: _operands(field, missing)[1])


def rule_cascade(
    settings: MonitorSettings = MonitorSettings(), rules=MONITOR_RULES, missing: str = "skip"
) -> Column:
    """Label of the first rule that holds, else NULL."""
    expr = None
    for rule in rules:
        test, label = rule_test(rule, settings, missing), rule_label(rule, missing)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr


def apply_rules(
    windows: DataFrame,
    settings: MonitorSettings = MonitorSettings(),
    rules=MONITOR_RULES,
    missing: str = "skip",
    output: str = "rule_anomaly",
) -> DataFrame:
    """Add ``rule_anomaly``: the first firing rule's label, NULL if none fires."""
    return windows.withColumn(output, rule_cascade(settings, rules, missing))


def apply_rules_short(windows: DataFrame, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    return apply_rules(windows, settings, SHORT_RULES)


def apply_rules_legacy_nulls(windows: DataFrame, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    return apply_rules(windows, settings, missing="impute")


def rule_by_kind(kind: str, rules=MONITOR_RULES) -> Rule:
    for rule in rules:
        if rule.kind == kind:
            return rule
    raise KeyError(kind)


def windows_breaking(
    windows: DataFrame, kind: str, settings: MonitorSettings = MonitorSettings()
) -> DataFrame:
    """Windows one rule labels, whatever the other rules say, with its metrics and label."""
    rule = rule_by_kind(kind)
    shown = [f for _, f, _, _ in string.Formatter().parse(rule.template) if f]
    return windows.where(rule_test(rule, settings)).select(
        "patient_id", "age_group", "window_start", *shown, rule_label(rule).alias("label")
    )


def rule_kind(label: Column) -> Column:
    """The rule kind of a label: the text before ``' ('``."""
    return F.substring_index(label, " (", 1)


def _cascade_sql(labels: dict[str, str], legacy: bool = False) -> str:
    def num(col: str) -> str:
        if legacy:
            stand_in = IMPUTED_VALUES[col]
            return f"(CASE WHEN {col} IS NULL OR {col} = 0 THEN {stand_in} ELSE {col} END)"
        return col

    def txt(col: str) -> str:
        shown = f"CASE WHEN {col} IS NULL OR isnan({col}) THEN 'n/a' ELSE printf('%.1f', {col}) END"
        if legacy:
            return f"(CASE WHEN {col} IS NULL OR {col} = 0 THEN '{IMPUTED_VALUES[col]}' ELSE {shown} END)"
        return f"({shown})"

    def label(template: str) -> str:
        out = []
        for literal, field, _, _ in string.Formatter().parse(template):
            if literal:
                out.append("'" + literal.replace("'", "''") + "'")
            if field:
                out.append(txt(field))
        return " || ".join(out)

    return f"""CASE
    WHEN {num('avg_hr')} > t.heart_rate_max THEN {label(labels['Tachycardia'])}
    WHEN {num('avg_hr')} < t.heart_rate_min THEN {label(labels['Bradycardia'])}
    WHEN {num('avg_glucose')} > t.glucose_max THEN {label(labels['Hyperglycemia'])}
    WHEN {num('avg_glucose')} < t.glucose_min THEN {label(labels['Hypoglycemia'])}
    WHEN {num('avg_bp_systolic')} > t.bp_systolic_max THEN {label(labels['Hypertensive Crisis'])}
    WHEN {num('avg_spo2')} < t.spo2_min THEN {label(labels['Hypoxia'])}
  END"""


THRESHOLDS_SQL = """
SELECT
  max(CAST(value AS DOUBLE)) FILTER (WHERE setting = 'heart_rate_min') AS heart_rate_min,
  max(CAST(value AS DOUBLE)) FILTER (WHERE setting = 'heart_rate_max') AS heart_rate_max,
  max(CAST(value AS DOUBLE)) FILTER (WHERE setting = 'glucose_min') AS glucose_min,
  max(CAST(value AS DOUBLE)) FILTER (WHERE setting = 'glucose_max') AS glucose_max,
  max(CAST(value AS DOUBLE)) FILTER (WHERE setting = 'bp_systolic_max') AS bp_systolic_max,
  max(CAST(value AS DOUBLE)) FILTER (WHERE setting = 'spo2_min') AS spo2_min
FROM monitor_settings WHERE unit <> 'interval'
"""

_FULL_LABELS = {r.kind: r.template for r in MONITOR_RULES}

# DuckDB statements of the rule cascades over the window metrics, used as test oracles.
LABELLED_WINDOWS_SQL = f"""
SELECT w.*, {_cascade_sql(_FULL_LABELS)} AS rule_anomaly
FROM ({WINDOW_METRICS_SQL}) w CROSS JOIN ({THRESHOLDS_SQL}) t
"""

APPLY_RULES_SQL = f"SELECT patient_id, age_group, window_start, rule_anomaly FROM ({LABELLED_WINDOWS_SQL}) l"

APPLY_RULES_SHORT_SQL = f"""
SELECT patient_id, age_group, window_start, {_cascade_sql(SHORT_LABELS)} AS rule_anomaly
FROM ({WINDOW_METRICS_SQL}) w CROSS JOIN ({THRESHOLDS_SQL}) t
"""

APPLY_RULES_LEGACY_NULLS_SQL = f"""
SELECT patient_id, age_group, window_start, {_cascade_sql(_FULL_LABELS, legacy=True)} AS rule_anomaly
FROM ({WINDOW_METRICS_SQL}) w CROSS JOIN ({THRESHOLDS_SQL}) t
"""

ABNORMAL_WINDOWS_SQL = f"""
SELECT patient_id, age_group, window_start, window_end, reading_count, rule_anomaly
FROM ({LABELLED_WINDOWS_SQL}) l WHERE rule_anomaly IS NOT NULL
"""


def _single_rule_sql(metric_cols: str, test: str, label: str) -> str:
    return f"""
SELECT patient_id, age_group, window_start, {metric_cols}, {label} AS label
FROM ({WINDOW_METRICS_SQL}) w CROSS JOIN ({THRESHOLDS_SQL}) t
WHERE {test}
"""


def _one(col: str) -> str:
    return f"(CASE WHEN {col} IS NULL OR isnan({col}) THEN 'n/a' ELSE printf('%.1f', {col}) END)"


RULE_TACHYCARDIA_SQL = _single_rule_sql(
    "avg_hr", "avg_hr > t.heart_rate_max", f"'Tachycardia (HR=' || {_one('avg_hr')} || ' bpm)'"
)
RULE_BRADYCARDIA_SQL = _single_rule_sql(
    "avg_hr", "avg_hr < t.heart_rate_min", f"'Bradycardia (HR=' || {_one('avg_hr')} || ' bpm)'"
)
RULE_HYPERGLYCEMIA_SQL = _single_rule_sql(
    "avg_glucose",
    "avg_glucose > t.glucose_max",
    f"'Hyperglycemia (Glucose=' || {_one('avg_glucose')} || ' mg/dL)'",
)
RULE_HYPOGLYCEMIA_SQL = _single_rule_sql(
    "avg_glucose",
    "avg_glucose < t.glucose_min",
    f"'Hypoglycemia (Glucose=' || {_one('avg_glucose')} || ' mg/dL)'",
)
RULE_HYPERTENSION_SQL = _single_rule_sql(
    "avg_bp_systolic, avg_bp_diastolic",
    "avg_bp_systolic > t.bp_systolic_max",
    f"'Hypertensive Crisis (BP=' || {_one('avg_bp_systolic')} || '/' || {_one('avg_bp_diastolic')} || ' mmHg)'",
)
RULE_HYPOXIA_SQL = _single_rule_sql(
    "avg_spo2", "avg_spo2 < t.spo2_min", f"'Hypoxia (SpO2=' || {_one('avg_spo2')} || '%)'"
)

RULE_LABEL_COUNTS_SQL = f"""
WITH kinds(rule_kind) AS (VALUES ('Tachycardia'), ('Bradycardia'), ('Hyperglycemia'),
  ('Hypoglycemia'), ('Hypertensive Crisis'), ('Hypoxia'))
SELECT k.rule_kind, count(l.rule_anomaly) AS windows
FROM kinds k LEFT JOIN ({LABELLED_WINDOWS_SQL}) l
  ON split_part(l.rule_anomaly, ' (', 1) = k.rule_kind
GROUP BY k.rule_kind
"""

PATIENT_ABNORMAL_SUMMARY_SQL = f"""
SELECT patient_id, split_part(rule_anomaly, ' (', 1) AS rule_kind, count(*) AS windows,
  min(window_start) AS first_window_start, max(window_start) AS last_window_start
FROM ({LABELLED_WINDOWS_SQL}) l WHERE rule_anomaly IS NOT NULL
GROUP BY 1, 2
"""
