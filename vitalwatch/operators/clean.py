"""Reading cleanup: event time, required keys, impossible and NaN vitals.

All steps are narrow column expressions, so a chain of them compiles into one
whole-stage-codegen span next to the Parquet scan, and the key filters are pushed into it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.functions.text import not_nan
from vitalwatch.functions.timeparse import parse_instant
from vitalwatch.schema import VITALS

# Physiologically possible ranges, bounds included; values outside become NULL.
DEFAULT_RANGES: dict[str, tuple[float, float]] = {
    "heart_rate": (0.0, 300.0),
    "bp_systolic": (0.0, 300.0),
    "glucose": (0.0, 1000.0),
}


def parse_event_time(readings: DataFrame, source: str = "timestamp") -> DataFrame:
    """Add ``event_time``, the instant in the ``timestamp`` text, NULL when invalid."""
    return readings.withColumn("event_time", parse_instant(F.col(source)))


def drop_missing_key(readings: DataFrame) -> DataFrame:
    """Drop readings with a NULL ``patient_id``; empty or odd ids are values and stay."""
    return readings.where(F.col("patient_id").isNotNull())


def drop_missing_time(readings: DataFrame) -> DataFrame:
    """Keep readings whose timestamp parses, adding ``event_time`` if it is not there yet."""
    if "event_time" not in readings.columns:
        readings = parse_event_time(readings)
    return readings.where(F.col("event_time").isNotNull())


def null_out_of_range(
    readings: DataFrame, ranges: Mapping[str, tuple[float, float]] = DEFAULT_RANGES
) -> DataFrame:
    """NULL each vital outside its inclusive range (NaN too); never clamp, never drop a row."""
    if not ranges:
        return readings
    return readings.withColumns(
        {
            name: F.when(F.col(name).between(low, high), F.col(name))
            for name, (low, high) in ranges.items()
        }
    )


def null_nan_vitals(readings: DataFrame, vitals=VITALS) -> DataFrame:
    """Treat a NaN vital as missing."""
    return readings.withColumns({name: not_nan(F.col(name)) for name in vitals})


def clean_readings(
    readings: DataFrame, ranges: Mapping[str, tuple[float, float]] | None = DEFAULT_RANGES
) -> DataFrame:
    """Parse event time, drop rows without key or time, NULL NaN and impossible vitals.

    ``ranges=None`` (or ``{}``) skips the range check, which is the monitor's own cleanup.
    Repeated rows stay repeated: a redelivered reading counts again downstream.
    """
    cleaned = drop_missing_time(drop_missing_key(parse_event_time(readings)))
    cleaned = null_nan_vitals(cleaned)
    if ranges:
        cleaned = null_out_of_range(cleaned, ranges)
    return cleaned


def clean_readings_without_ranges(readings: DataFrame) -> DataFrame:
    """The monitor's cleanup: event time, key and time filters, NaN as missing, no ranges."""
    return clean_readings(readings, ranges=None)


# DuckDB statement of the same cleanup over a ``vital_readings`` view, used as a test oracle.
PARSED_READINGS_SQL = r"""
SELECT *,
  CASE WHEN regexp_matches(timestamp,
         '^\s*\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\s*$')
       THEN timezone('UTC', TRY_CAST(trim(timestamp) AS TIMESTAMPTZ)) END AS event_time
FROM vital_readings
"""

CLEAN_READINGS_WITHOUT_RANGES_SQL = f"""
SELECT patient_id, age_group,
  CASE WHEN isnan(heart_rate) THEN NULL ELSE heart_rate END AS heart_rate,
  CASE WHEN isnan(bp_systolic) THEN NULL ELSE bp_systolic END AS bp_systolic,
  CASE WHEN isnan(bp_diastolic) THEN NULL ELSE bp_diastolic END AS bp_diastolic,
  CASE WHEN isnan(glucose) THEN NULL ELSE glucose END AS glucose,
  CASE WHEN isnan(spo2) THEN NULL ELSE spo2 END AS spo2,
  timestamp, device_id, anomaly_type, source_file, landed_at, event_time
FROM ({PARSED_READINGS_SQL}) parsed
WHERE patient_id IS NOT NULL AND event_time IS NOT NULL
"""

CLEAN_READINGS_SQL = f"""
SELECT patient_id, age_group,
  CASE WHEN heart_rate BETWEEN 0 AND 300 THEN heart_rate END AS heart_rate,
  CASE WHEN bp_systolic BETWEEN 0 AND 300 THEN bp_systolic END AS bp_systolic,
  bp_diastolic,
  CASE WHEN glucose BETWEEN 0 AND 1000 THEN glucose END AS glucose,
  spo2, timestamp, device_id, anomaly_type, source_file, landed_at, event_time
FROM ({CLEAN_READINGS_WITHOUT_RANGES_SQL}) unranged
"""

DROP_MISSING_KEY_SQL = "SELECT * FROM vital_readings WHERE patient_id IS NOT NULL"

DROP_MISSING_TIME_SQL = f"SELECT * FROM ({PARSED_READINGS_SQL}) parsed WHERE event_time IS NOT NULL"

NULL_OUT_OF_RANGE_SQL = """
SELECT patient_id, age_group,
  CASE WHEN heart_rate BETWEEN 0 AND 300 THEN heart_rate END AS heart_rate,
  CASE WHEN bp_systolic BETWEEN 0 AND 300 THEN bp_systolic END AS bp_systolic,
  bp_diastolic,
  CASE WHEN glucose BETWEEN 0 AND 1000 THEN glucose END AS glucose,
  spo2, timestamp, device_id, anomaly_type, source_file, landed_at
FROM vital_readings
"""
