"""Per-patient event-time window metrics.

One row per (patient_id, age_group, window_start) holding at least one reading: five means,
the reading count and three peaks.  Windows are epoch-aligned ``[start, start + length)``
intervals, one every ``slide``; a reading lies in ``length / slide`` of them.

Plan: ``window()`` expands each reading to its windows, then a partial hash aggregate
combines rows per task before one exchange on the window key and a final aggregate.  The
key includes the window start, so a patient holding a large share of all readings (the
placeholder id of unassigned devices) is spread over thousands of window keys instead of
one task, and the partial aggregate has already collapsed its rows per task.

Means are taken over the readings as they are, so a window of one reading has that reading as its
mean.  The last bits of a mean may depend on the order of addition.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwatch.config import MonitorSettings
from vitalwatch.operators.clean import CLEAN_READINGS_SQL, CLEAN_READINGS_WITHOUT_RANGES_SQL
from vitalwatch.schema import WINDOW_METRIC_COLUMNS

# (output column, input vital) of the window means and peaks, in output order.
MEANS = [
    ("avg_hr", "heart_rate"),
    ("avg_bp_systolic", "bp_systolic"),
    ("avg_bp_diastolic", "bp_diastolic"),
    ("avg_glucose", "glucose"),
    ("avg_spo2", "spo2"),
]
PEAKS = [("max_hr", "heart_rate"), ("max_glucose", "glucose"), ("max_bp_systolic", "bp_systolic")]

#: The columns that tell the windows of :func:`readings_by_window` apart.
WINDOW_GROUP = ["patient_id", "age_group", "stretch", "window_start", "window_end"]
#: Window lengths in a stretch: in longer ones fewer readings are sent twice, shorter ones spread a busy patient better.
STRETCH_WINDOWS = 6


def metric_aggregates() -> list[Column]:
    """The aggregate expressions of the window metrics, in output order."""
    means = [F.avg(vital).alias(out) for out, vital in MEANS]
    return [*means, F.count(F.lit(1)).alias("reading_count"), *(F.max(vital).alias(out) for out, vital in PEAKS)]


def window_column(settings: MonitorSettings, time_col: str = "event_time") -> Column:
    if settings.slide_seconds == settings.window_seconds:
        return F.window(time_col, settings.window_duration)
    return F.window(time_col, settings.window_duration, settings.slide_duration)


def readings_by_window(readings: DataFrame, settings: MonitorSettings, tasks: int) -> DataFrame:
    """A row for each of ``readings`` and each of its windows, with all rows of a window in one of ``tasks`` tasks.

    Adds ``window_start``, ``window_end`` and ``stretch``, the stretch of time that the window starts in.
    Readings are dealt out by patient, age group and stretch before they are repeated for their windows, so only
    those near the end of a stretch are sent twice.  Aggregates grouped by :data:`WINDOW_GROUP` need no
    further shuffle.
    """
    length, slide = settings.window_seconds * 1_000_000, settings.slide_seconds * 1_000_000
    span = slide * math.ceil(STRETCH_WINDOWS * length / slide)
    floor = lambda time, step: time - F.pmod(time, F.lit(step))
    time = F.unix_micros("event_time")
    last = floor(time, slide)
    first = floor(time - length, slide) + slide
    stretches = F.sequence(floor(first, span), floor(last, span), F.lit(span))
    dealt = readings.withColumn("stretch", F.explode(stretches)).repartition(tasks, "patient_id", "age_group", "stretch")
    starts = F.sequence(F.greatest(first, "stretch"), F.least(last, F.col("stretch") + (span - slide)), F.lit(slide))
    return dealt.withColumn("start", F.explode(starts)).withColumns({
        "window_start": F.timestamp_micros("start"), "window_end": F.timestamp_micros(F.col("start") + length)
    }).drop("start")


def window_metrics(
    readings: DataFrame,
    settings: MonitorSettings = MonitorSettings(),
    time_col: str = "event_time",
) -> DataFrame:
    """Window metrics of cleaned readings (they need ``event_time`` and the vitals).

    NULL ``age_group`` is its own group; keys are compared exactly.
    """
    grouped = readings.groupBy(
        window_column(settings, time_col).alias("window"), "patient_id", "age_group"
    ).agg(*metric_aggregates())
    return grouped.select(
        "patient_id",
        "age_group",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *WINDOW_METRIC_COLUMNS[4:],
    )


def tumbling_window_metrics(
    readings: DataFrame, settings: MonitorSettings = MonitorSettings()
) -> DataFrame:
    """Window metrics over non-overlapping windows: each reading lies in exactly one."""
    return window_metrics(readings, settings.tumbling())


def _window_metrics_sql(cleaned_sql: str, slide_setting: str) -> str:
    return f"""
WITH s AS (
  SELECT
    CAST(epoch(CAST(max(value) FILTER (WHERE setting = 'window_duration') AS INTERVAL)) * 1000000 AS BIGINT) AS w_us,
    CAST(epoch(CAST(max(value) FILTER (WHERE setting = '{slide_setting}') AS INTERVAL)) * 1000000 AS BIGINT) AS s_us
  FROM monitor_settings),
c AS ({cleaned_sql}),
x AS (
  SELECT c.*, (epoch_us(c.event_time) // s.s_us - k) * s.s_us AS ws_us, s.w_us
  FROM c CROSS JOIN s CROSS JOIN range(0, 1000) t(k)
  WHERE k * s.s_us < s.w_us)
SELECT patient_id, age_group,
  make_timestamp(ws_us) AS window_start,
  make_timestamp(ws_us + w_us) AS window_end,
  avg(heart_rate) AS avg_hr,
  avg(bp_systolic) AS avg_bp_systolic,
  avg(bp_diastolic) AS avg_bp_diastolic,
  avg(glucose) AS avg_glucose,
  avg(spo2) AS avg_spo2,
  count(*) AS reading_count,
  max(heart_rate) AS max_hr, max(glucose) AS max_glucose, max(bp_systolic) AS max_bp_systolic
FROM x
WHERE epoch_us(event_time) < ws_us + w_us
GROUP BY patient_id, age_group, ws_us, w_us
"""


# DuckDB statements of the window metrics over ``vital_readings`` and ``monitor_settings``.
WINDOW_METRICS_SQL = _window_metrics_sql(CLEAN_READINGS_WITHOUT_RANGES_SQL, "slide_duration")
WINDOW_METRICS_WITH_RANGES_SQL = _window_metrics_sql(CLEAN_READINGS_SQL, "slide_duration")
TUMBLING_WINDOW_METRICS_SQL = _window_metrics_sql(CLEAN_READINGS_WITHOUT_RANGES_SQL, "window_duration")
