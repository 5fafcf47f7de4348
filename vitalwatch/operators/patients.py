"""Views of patients over time: silence, lasting problems, typical vitals, and records fit for research."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalwatch.config import MonitorSettings
from vitalwatch.functions.timeparse import parse_window_bound
from vitalwatch.operators.clean import CLEAN_READINGS_SQL, CLEAN_READINGS_WITHOUT_RANGES_SQL
from vitalwatch.operators.quantiles import exact_percentiles
from vitalwatch.operators.receipts import delivered_by_window
from vitalwatch.operators.state import CURRENT_WINDOW_STATE_SQL
from vitalwatch.operators.windows import window_column
from vitalwatch.schema import METRIC_COLUMNS, VITALS

AGE_GROUPS = ["adult", "elderly", "pediatric"]
PERCENTILES = {"p05": 0.05, "median": 0.5, "p95": 0.95}

#: Earlier windows that a baseline needs, and the deviation below which a vital counts as steady.
BASELINE, STEADY = 5, 1e-6


def monitoring_gaps(cleaned: DataFrame, limit_seconds: int) -> DataFrame:
    """Stretches of more than ``limit_seconds`` without a reading of a patient.

    ``next_reading`` is NULL for a patient who is silent at the end of the data.  Two readings
    within one time slot of the limit's length are never a gap apart, so each slot is first
    reduced to its earliest and latest reading; only those are put in order per patient.
    """
    slot = F.floor(F.unix_micros("event_time") / F.lit(limit_seconds * 1_000_000))
    slots = cleaned.groupBy("patient_id", slot.alias("slot")).agg(
        F.min("event_time").alias("first_reading"), F.max("event_time").alias("last_reading")
    )
    end = cleaned.agg(F.max("event_time")).scalar()
    following = F.lead("first_reading").over(Window.partitionBy("patient_id").orderBy("slot"))
    silent = F.unix_micros(F.coalesce("next_reading", end)) - F.unix_micros("last_reading")
    return (
        slots.select("patient_id", "last_reading", following.alias("next_reading"))
        .withColumn("silent", silent)
        .where(F.col("silent") > limit_seconds * 1_000_000)
        .select("patient_id", "last_reading", "next_reading", F.floor(F.col("silent") / 1_000_000).alias("silent_seconds"))
    )


def abnormal_episodes(current: DataFrame) -> DataFrame:
    """Abnormal windows of one patient and kind that overlap or touch, merged into one episode.

    ``current`` holds the latest revision of every window.
    """
    silent = current.withColumns({"alerts": F.lit(0), "first_alert_at": F.lit(None).cast("timestamp")})
    return _episodes(silent).drop("alerts", "first_alert_at")


def episode_alert_delay(current: DataFrame, receipts: DataFrame) -> DataFrame:
    """For each episode, how many alerts about its windows were delivered, and how long the first one took.

    A receipt that is logged twice is one alert; an episode that nobody heard of has no delay.
    """
    keys = ["patient_id", "age_group", "start"]
    alerts = delivered_by_window(receipts).withColumnRenamed("window_start", "start")
    windows = current.where("is_anomaly").withColumn("start", parse_window_bound(F.col("window_start"))).alias("w")
    told = windows.join(alerts.alias("a"), [F.col(f"w.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys], "left")
    found = _episodes(told.select("w.*", F.coalesce("a.alerts", F.lit(0)).alias("alerts"), "a.first_alert_at"))
    delay = F.floor((F.unix_micros("first_alert_at") - F.unix_micros("episode_start")) / 1_000_000)
    return found.drop("windows").withColumn("delay_seconds", delay)


def _episodes(windows: DataFrame) -> DataFrame:
    """Episodes of the abnormal ``windows``, with the sum of ``alerts`` and the least ``first_alert_at``.

    Windows with the same start are combined first, so a patient has at most one row per kind and slide to
    put in order.
    """
    told = [F.sum("alerts").alias("alerts"), F.min("first_alert_at").alias("first_alert_at")]
    spans = (
        windows.where("is_anomaly")
        .groupBy(
            "patient_id",
            F.substring_index("final_anomaly_type", " (", 1).alias("kind"),
            parse_window_bound(F.col("window_start")).alias("start"),
        )
        .agg(F.max(parse_window_bound(F.col("window_end"))).alias("end"), F.count(F.lit(1)).alias("rows"), *told)
    )
    order = Window.partitionBy("patient_id", "kind").orderBy("start")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.withColumn("begins", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    return (
        begins.withColumn("episode", F.sum("begins").over(order))
        .groupBy("patient_id", "kind", "episode")
        .agg(F.min("start").alias("episode_start"), F.max("end").alias("episode_end"), F.sum("rows").alias("windows"), *told)
        .drop("episode")
    )


def abrupt_excursions(cleaned: DataFrame, settings: MonitorSettings = MonitorSettings()) -> DataFrame:
    """Windows in which a patient's mean lies more than three standard deviations from that patient's earlier windows.

    Readings are averaged per window first, so a patient has at most one row per vital and window to put in order.
    """
    names = ["heart_rate", "bp_systolic", "glucose"]
    window = window_column(settings.tumbling())
    means = cleaned.groupBy("patient_id", window.alias("window")).agg(*(F.avg(x).alias(x) for x in names))
    values = means.select("patient_id", F.col("window.start").alias("window_start"), *names).unpivot(["patient_id", "window_start"], names, "vital", "value").where("value is not null")
    earlier = Window.partitionBy("patient_id", "vital").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    known = values.withColumns({
        "windows": F.count("value").over(earlier), "baseline_mean": F.avg("value").over(earlier), "baseline_sd": F.stddev_samp("value").over(earlier)
    })
    known = known.withColumn("baseline_sd", F.when(F.col("baseline_sd") < STEADY, F.lit(0.0)).otherwise(F.col("baseline_sd")))
    far = F.abs(F.col("value") - F.col("baseline_mean")) > 3 * F.col("baseline_sd") + STEADY
    return known.where((F.col("windows") >= BASELINE) & far).drop("windows")


def vital_values(cleaned: DataFrame) -> DataFrame:
    """``(age_group, patient_id, vital, value)``: a row for each vital sign that a reading carries."""
    group = F.lower(F.trim("age_group"))
    named = cleaned.select(F.when(group.isin(AGE_GROUPS), group).otherwise("unknown").alias("age_group"), "patient_id", *VITALS)
    return named.unpivot(["age_group", "patient_id"], VITALS, "vital", "value").where("value IS NOT NULL")


def vitals_by_age_group(values: DataFrame) -> DataFrame:
    """Count, patients, mean and exact percentiles of each vital sign in each age group."""
    keys = ["age_group", "vital"]
    found = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("patient_id").alias("patients"), F.avg("value").alias("mean")
    )
    return found.join(exact_percentiles(values, "value", PERCENTILES, keys).drop("n"), keys)


def keyed_hash(text: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of ``text`` under ``secret`` (at most 64 bytes), in hexadecimal."""
    if not 16 <= len(secret) <= 64:
        raise ValueError("the secret must have 16 to 64 bytes")
    padded = secret.ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in padded)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def deidentified_windows(current: DataFrame, secret: bytes) -> DataFrame:
    """The latest revision of every window without patient ids, times and batch numbers.

    A patient's rows share a ``subject_key``, which only the holder of ``secret`` can work out
    from a patient id; time is counted from the patient's first window.
    """
    start = parse_window_bound(F.col("window_start"))
    first = current.groupBy("patient_id").agg(F.min(start).alias("first_start"))
    minutes = F.floor((F.unix_seconds(start) - F.unix_seconds("first_start")) / 60)
    return current.join(first, "patient_id").select(
        keyed_hash(F.col("patient_id"), secret).alias("subject_key"),
        "age_group",
        minutes.alias("minutes_since_first"),
        *METRIC_COLUMNS,
        "is_anomaly",
        "final_anomaly_type",
    )


# DuckDB statements of the same queries.
MONITORING_GAPS_SQL = f"""
WITH times AS (SELECT DISTINCT patient_id, event_time FROM ({CLEAN_READINGS_WITHOUT_RANGES_SQL}) c),
steps AS (
  SELECT patient_id, event_time AS last_reading,
    lead(event_time) OVER (PARTITION BY patient_id ORDER BY event_time) AS next_reading,
    max(event_time) OVER () AS final_reading
  FROM times),
silent AS (
  SELECT *, epoch_us(coalesce(next_reading, final_reading)) - epoch_us(last_reading) AS us FROM steps)
SELECT patient_id, last_reading, next_reading, us // 1000000 AS silent_seconds
FROM silent
WHERE us > (SELECT epoch_us(CAST(value AS INTERVAL)) FROM monitor_settings WHERE setting = 'window_duration')
"""

ABRUPT_EXCURSIONS_SQL = f"""
WITH means AS (
  SELECT patient_id, time_bucket(INTERVAL 5 MINUTES, event_time) AS window_start,
    avg(heart_rate) AS heart_rate, avg(bp_systolic) AS bp_systolic, avg(glucose) AS glucose
  FROM ({CLEAN_READINGS_SQL}) c GROUP BY ALL),
long AS (UNPIVOT means ON heart_rate, bp_systolic, glucose INTO NAME vital VALUE value),
known AS (
  SELECT *, count(*) OVER earlier AS n, avg(value) OVER earlier AS baseline_mean, stddev_samp(value) OVER earlier AS sd
  FROM long WINDOW earlier AS (PARTITION BY patient_id, vital ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT patient_id, window_start, vital, value, baseline_mean, CASE WHEN sd < 1e-6 THEN 0 ELSE sd END AS baseline_sd
FROM known WHERE n >= 5 AND abs(value - baseline_mean) > 3 * CASE WHEN sd < 1e-6 THEN 0 ELSE sd END + 1e-6
"""

ABNORMAL_EPISODES_SQL = f"""
WITH spans AS (
  SELECT patient_id, split_part(final_anomaly_type, ' (', 1) AS kind,
    CAST(window_start AS TIMESTAMP) AS s, max(CAST(window_end AS TIMESTAMP)) AS e, count(*) AS n
  FROM ({CURRENT_WINDOW_STATE_SQL}) c WHERE is_anomaly GROUP BY ALL),
marked AS (
  SELECT *, coalesce(s > max(e) OVER (PARTITION BY patient_id, kind ORDER BY s
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS begins
  FROM spans),
numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY patient_id, kind ORDER BY s ROWS UNBOUNDED PRECEDING) AS episode
  FROM marked)
SELECT patient_id, kind, min(s) AS episode_start, max(e) AS episode_end, CAST(sum(n) AS BIGINT) AS windows
FROM numbered GROUP BY patient_id, kind, episode
"""

VITALS_BY_AGE_GROUP_SQL = f"""
WITH named AS (
  SELECT CASE WHEN lower(trim(age_group)) IN ('adult', 'elderly', 'pediatric')
    THEN lower(trim(age_group)) ELSE 'unknown' END AS age_group,
    patient_id, heart_rate, bp_systolic, bp_diastolic, glucose, spo2
  FROM ({CLEAN_READINGS_SQL}) c),
long AS (UNPIVOT named ON heart_rate, bp_systolic, bp_diastolic, glucose, spo2 INTO NAME vital VALUE v)
SELECT age_group, vital, count(*) AS readings, count(DISTINCT patient_id) AS patients, avg(v) AS mean,
  quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.95) AS p95
FROM long GROUP BY age_group, vital
"""

EPISODE_ALERT_DELAY_SQL = f"""
WITH delivered AS (SELECT DISTINCT receipt_id, patient_id, age_group, CAST(window_start AS TIMESTAMP) AS s, attempted_at FROM alert_receipts WHERE message_id IS NOT NULL),
told AS (
  SELECT c.patient_id, split_part(c.final_anomaly_type, ' (', 1) AS kind, d.s, d.attempted_at
  FROM ({CURRENT_WINDOW_STATE_SQL}) c JOIN delivered d ON c.is_anomaly AND c.patient_id = d.patient_id
    AND c.age_group IS NOT DISTINCT FROM d.age_group AND CAST(c.window_start AS TIMESTAMP) = d.s)
SELECT e.patient_id, e.kind, e.episode_start, e.episode_end, count(t.s) AS alerts, min(t.attempted_at) AS first_alert_at,
  (epoch_us(min(t.attempted_at)) - epoch_us(e.episode_start)) // 1000000 AS delay_seconds
FROM ({ABNORMAL_EPISODES_SQL}) e LEFT JOIN told t
  ON e.patient_id = t.patient_id AND e.kind = t.kind AND t.s >= e.episode_start AND t.s < e.episode_end
GROUP BY e.patient_id, e.kind, e.episode_start, e.episode_end
"""
