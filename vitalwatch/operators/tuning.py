"""How many windows and patients other alert thresholds would flag, and how many known spikes they would catch.

A window that breaks a threshold breaks all laxer ones too.  So it is enough to know, for each window and
setting, how many of the tried thresholds it breaks; windows are counted by that number, and the counts are
added up from the strictest threshold on.  No window is copied for each threshold.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwatch.config import MonitorSettings
from vitalwatch.operators.inject import SPIKES
from vitalwatch.operators.lateness import NOISE, PAIRS_SQL
from vitalwatch.operators.windows import MEANS, window_column

#: Thresholds are tried at each whole distance up to this from the configured one.
REACH = 20


def tried_settings(settings: MonitorSettings) -> dict[str, tuple[str, float]]:
    """The vital and the value of each threshold in ``settings``."""
    names = [f.name for f in dataclasses.fields(settings) if f.name.endswith(("_min", "_max"))]
    return {name: (name.rpartition("_")[0], getattr(settings, name)) for name in names}


def broken(name: str, vital: str, value: float) -> Column:
    """How many of the tried thresholds the mean of ``vital`` breaks; a mean at a threshold doesn't break it."""
    off = F.col(vital) - value
    many = F.ceil(off - NOISE) + REACH if name.endswith("_max") else REACH - F.floor(off + NOISE)
    return F.when(off.isNull(), 0).otherwise(F.greatest(F.least(many, F.lit(2 * REACH + 1)), F.lit(0)))


def compared_thresholds(cleaned: DataFrame, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """``(setting, threshold, windows, patients, spike_windows)`` for each setting and each threshold tried alone.

    ``cleaned`` are readings with ``event_time``.  ``spike_windows`` counts the flagged windows that hold a
    reading with an injected spike of that vital.
    """
    tried = tried_settings(settings)
    spikes = {vital: label for label, vital, _, _ in SPIKES}
    holds = {vital: F.max(F.col("anomaly_type").eqNullSafe(spikes[vital])) if vital in spikes else F.lit(False) for _, vital in MEANS}
    windows = cleaned.groupBy(window_column(settings), "patient_id", "age_group").agg(
        *(F.avg(vital).alias(vital) for vital in holds), *(own.alias(f"{vital}_spike") for vital, own in holds.items())
    )
    each = [F.struct(F.lit(name).alias("setting"), broken(name, vital, value).alias("broken"), F.col(f"{vital}_spike").alias("spike")) for name, (vital, value) in tried.items()]
    rows = windows.select("patient_id", F.explode(F.array(*each)).alias("own")).select("patient_id", "own.*").where("broken > 0")
    # Each patient's windows are counted first; the patient counts once, at the most thresholds that a window breaks.
    own = rows.groupBy("setting", "patient_id", "broken").agg(F.count("*").alias("windows"), F.count_if("spike").alias("spike_windows"))
    most = own.groupBy("setting", "patient_id").agg(F.max("broken").alias("broken")).groupBy("setting", "broken").agg(F.count("*").alias("patients"))
    counts = own.groupBy("setting", "broken").agg(F.sum("windows").alias("windows"), F.sum("spike_windows").alias("spike_windows"))
    counts = counts.join(most, ["setting", "broken"], "left")
    steps = [(name, value + (k - REACH if name.endswith("_max") else REACH - k), k) for name, (_, value) in tried.items() for k in range(2 * REACH + 1)]
    thresholds = cleaned.sparkSession.createDataFrame(steps, "setting string, threshold double, step int")
    found = thresholds.join(counts.withColumnRenamed("setting", "own"), (F.col("setting") == F.col("own")) & (F.col("broken") > F.col("step")), "left")
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return found.groupBy("setting", "threshold").agg(total("windows"), total("patients"), total("spike_windows"))


# DuckDB statement of the same query: every window against every threshold.
COMPARED_THRESHOLDS_SQL = f"""{PAIRS_SQL},
w AS (
  SELECT patient_id, {", ".join(f"avg({vital}) AS {vital}" for _, vital in MEANS)},
    {", ".join(f"bool_or(coalesce(anomaly_type = '{label}', false)) AS {vital}_spike" for label, vital, _, _ in SPIKES)}
  FROM pairs GROUP BY patient_id, age_group, window_start),
t AS (
  SELECT setting, CAST(value AS DOUBLE) + d AS threshold, setting LIKE '%max' AS above
  FROM monitor_settings CROSS JOIN range(-{REACH}, {REACH + 1}) r(d) WHERE setting LIKE '%\\_min' ESCAPE '\\' OR setting LIKE '%\\_max' ESCAPE '\\'),
x AS (
  SELECT t.*, patient_id,
    CASE {" ".join(f"WHEN setting LIKE '{vital}%' THEN w.{vital}" for _, vital in MEANS)} END AS mean,
    CASE {" ".join(f"WHEN setting LIKE '{vital}%' THEN {vital}_spike" for _, vital, _, _ in SPIKES)} ELSE false END AS spike
  FROM t CROSS JOIN w),
f AS (SELECT *, coalesce(CASE WHEN above THEN mean - threshold ELSE threshold - mean END > 1e-9, false) AS flagged FROM x)
SELECT setting, threshold, count(*) FILTER (flagged) AS windows, count(DISTINCT patient_id) FILTER (flagged) AS patients,
  count(*) FILTER (flagged AND spike) AS spike_windows
FROM f GROUP BY setting, threshold
"""
