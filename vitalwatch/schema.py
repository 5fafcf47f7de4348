"""Declared schemas of readings, window metrics, processed records and alerts.

Readings are always read with these schemas, never by inference, so a malformed message
degrades to NULL fields instead of changing the table's types.
"""

from pyspark.sql import types as T

# The ten fields a device sends in one reading message, in message order.
READING_FIELDS = [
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
]

VITALS = ["heart_rate", "bp_systolic", "bp_diastolic", "glucose", "spo2"]

READING_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name in VITALS else T.StringType(), True)
        for name in READING_FIELDS
    ]
)

# Columns the raw zone adds to each landed reading: the file and its landing time.
LANDING_COLUMNS = ["source_file", "landed_at"]

WINDOW_KEY = ["patient_id", "age_group", "window_start"]

# Window metrics, in output order.
METRIC_COLUMNS = [
    "avg_hr",
    "avg_bp_systolic",
    "avg_bp_diastolic",
    "avg_glucose",
    "avg_spo2",
    "reading_count",
    "max_hr",
    "max_glucose",
    "max_bp_systolic",
]
WINDOW_METRIC_COLUMNS = ["patient_id", "age_group", "window_start", "window_end"] + METRIC_COLUMNS

# The five window means the outlier model looks at, in feature order.
FEATURES = ["avg_hr", "avg_glucose", "avg_bp_systolic", "avg_bp_diastolic", "avg_spo2"]

VERDICT_COLUMNS = [
    "rule_anomaly",
    "is_ml_anomaly",
    "anomaly_score",
    "is_anomaly",
    "final_anomaly_type",
    "processed_at",
    "batch_id",
]
PROCESSED_COLUMNS = WINDOW_METRIC_COLUMNS + VERDICT_COLUMNS

PROCESSED_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("window_start", T.StringType()),
        T.StructField("window_end", T.StringType()),
        T.StructField("avg_hr", T.DoubleType()),
        T.StructField("avg_bp_systolic", T.DoubleType()),
        T.StructField("avg_bp_diastolic", T.DoubleType()),
        T.StructField("avg_glucose", T.DoubleType()),
        T.StructField("avg_spo2", T.DoubleType()),
        T.StructField("reading_count", T.LongType()),
        T.StructField("max_hr", T.DoubleType()),
        T.StructField("max_glucose", T.DoubleType()),
        T.StructField("max_bp_systolic", T.DoubleType()),
        T.StructField("rule_anomaly", T.StringType()),
        T.StructField("is_ml_anomaly", T.BooleanType()),
        T.StructField("anomaly_score", T.DoubleType()),
        T.StructField("is_anomaly", T.BooleanType()),
        T.StructField("final_anomaly_type", T.StringType()),
        T.StructField("processed_at", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
