"""What the monitor's watermark leaves out, worked out from the landed readings without running a stream.

The monitor admits files oldest first, a few per micro-batch.  Its watermark is the greatest event time of
all earlier batches minus the delay, and a reading is not counted in a window that ended by then.  Batches
and watermarks follow from the files' landing times and greatest event times, so one pass over the readings
tells which of them were dropped, how far the monitor's windows are off, and which need repair.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalwatch.config import MonitorSettings
from vitalwatch.operators import alerts, output, rules
from vitalwatch.operators.clean import CLEAN_READINGS_WITHOUT_RANGES_SQL
from vitalwatch.operators.windows import MEANS, PEAKS, WINDOW_GROUP, readings_by_window, window_column
from vitalwatch.schema import METRIC_COLUMNS, WINDOW_KEY, WINDOW_METRIC_COLUMNS
from vitalwatch.session import materialize

#: Batches whose greatest event times one task puts in order.
CHUNK = 10_000
#: Readings whose windows one task works out.
READINGS_PER_TASK = 200_000
#: A difference between means that comes from the order of addition.
NOISE = 1e-9
#: The batch number of alerts about repaired windows; the monitor's own batches count from 0.
REPAIR_BATCH = -1

VALUES = {name: vital for name, vital in MEANS + PEAKS}


def admission(readings: DataFrame, max_files: int = 10) -> DataFrame:
    """``(source_file, batch_id)``: the micro-batch that admits each file, in order of landing and then name.

    Files are put in order minute by minute, so no task sorts them all.
    """
    files = readings.groupBy("source_file").agg(F.min("landed_at").alias("landed_at")).withColumn("minute", F.date_trunc("minute", "landed_at"))
    earlier = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = files.groupBy("minute").agg(F.count("*").alias("files")).select("minute", F.coalesce(F.sum("files").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("minute").orderBy("landed_at", "source_file")) - 1
    return files.withColumn("place", place).join(minutes, "minute").select("source_file", F.floor((F.col("before") + F.col("place")) / max_files).alias("batch_id"))


def watermarks(latest: DataFrame, settings: MonitorSettings) -> DataFrame:
    """``(batch_id, watermark)`` from ``latest (batch_id, event_time)``, each batch's greatest event time.

    The first batch has no watermark.  Batches are put in order in chunks, and the chunks by their maxima.
    """
    rows = latest.groupBy("batch_id").agg(F.max("event_time").alias("latest")).withColumn("chunk", F.floor(F.col("batch_id") / CHUNK))
    before = lambda window: F.max("latest").over(window.rowsBetween(Window.unboundedPreceding, -1))
    chunks = rows.groupBy("chunk").agg(F.max("latest").alias("latest")).select("chunk", before(Window.orderBy("chunk")).alias("earlier"))
    greatest = F.greatest("earlier", before(Window.partitionBy("chunk").orderBy("batch_id")))
    marked = rows.join(chunks, "chunk").withColumn("greatest", greatest)
    return marked.select("batch_id", (F.col("greatest") - F.expr(f"INTERVAL {settings.watermark_seconds} SECONDS")).alias("watermark"))


def tasks_for(readings: DataFrame) -> int:
    """How many tasks should share the windows of ``readings``, so that a task's memory doesn't grow with their number."""
    return max(readings.sparkSession.sparkContext.defaultParallelism, math.ceil(readings.count() / READINGS_PER_TASK))


def marked(cleaned: DataFrame, admitted: DataFrame, settings: MonitorSettings) -> DataFrame:
    """``cleaned`` readings with the ``batch_id`` that admitted them and the ``watermark`` they met.

    The table of files is stored first: Spark then knows its size, and sends a small one to every task instead of
    shuffling the readings.
    """
    latest = cleaned.groupBy("source_file").agg(F.max("event_time").alias("event_time"))
    files = materialize(admitted.join(latest, "source_file", "left"), "admitted-files")
    met = materialize(files.drop("event_time").join(watermarks(files, settings), "batch_id"), "met-watermarks")
    return cleaned.join(met, "source_file")


def dropped_pairs(readings: DataFrame, settings: MonitorSettings) -> DataFrame:
    """A row for each of ``readings (..., batch_id, watermark)`` and each of its windows in which it isn't counted."""
    late = readings.where(F.col("event_time") < F.col("watermark")).withColumn("window", window_column(settings))
    start = F.col("window.start").alias("window_start")
    return late.where(F.col("window.end") <= F.col("watermark")).select("patient_id", "age_group", start, "event_time", "source_file", "batch_id")


def compared_metrics(readings: DataFrame, settings: MonitorSettings, tasks: int | None = None) -> DataFrame:
    """Window metrics over all readings, and as ``live_...`` over those that the watermark let pass.

    Both come from one aggregation.  A window that the monitor never saw has ``live_reading_count`` 0.
    """
    counted = F.coalesce(F.col("window_end") > F.col("watermark"), F.lit(True))
    aggregates = []
    for prefix, value in (("", F.col), ("live_", lambda vital: F.when(counted, F.col(vital)))):
        aggregates += [F.avg(value(vital)).alias(prefix + name) for name, vital in MEANS]
        aggregates += [F.max(value(vital)).alias(prefix + name) for name, vital in PEAKS]
    aggregates += [F.count("*").alias("reading_count"), F.count_if(counted).alias("live_reading_count")]
    grouped = readings_by_window(readings, settings, tasks or tasks_for(readings)).groupBy(*WINDOW_GROUP).agg(*aggregates)
    return grouped.select(*WINDOW_METRIC_COLUMNS, *(f"live_{name}" for name in METRIC_COLUMNS))


def window_changelog(readings: DataFrame, settings: MonitorSettings, tasks: int | None = None) -> DataFrame:
    """Each window's metrics after each micro-batch that added readings to it, as the monitor reports them.

    Readings are first summed up per window and batch; only those sums, at most one per batch, are put in order.
    """
    vitals = dict.fromkeys(VALUES.values())
    partial = [F.count("*").alias("readings")]
    partial += [how(v).alias(f"{name}_{v}") for v in vitals for name, how in (("sum", F.sum), ("count", F.count), ("max", F.max))]
    expanded = readings_by_window(readings, settings, tasks or tasks_for(readings))
    counted = expanded.where(F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark")))
    sums = counted.groupBy(*WINDOW_GROUP, "batch_id").agg(*partial)
    so_far = Window.partitionBy(*WINDOW_GROUP).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda name: F.sum(name).over(so_far)
    metrics = {name: F.try_divide(total(f"sum_{v}"), total(f"count_{v}")) for name, v in MEANS}
    metrics |= {name: F.max(f"max_{v}").over(so_far) for name, v in PEAKS} | {"reading_count": total("readings")}
    return sums.select(*WINDOW_KEY, "window_end", *(metrics[name].alias(name) for name in METRIC_COLUMNS), "batch_id")


def metrics_drift(compared: DataFrame) -> DataFrame:
    """How far each window's metrics are off for want of the readings that came too late."""

    def drift(name: str) -> Column:
        off = F.col(f"live_{name}") - F.col(name)
        return F.when(F.abs(off) <= NOISE * F.abs(F.col(name)), F.lit(0.0)).otherwise(off).alias(f"{name}_drift")

    lost = F.col("reading_count") - F.col("live_reading_count")
    return compared.select(*WINDOW_KEY, F.col("live_reading_count").alias("stream_readings"), lost.alias("dropped_readings"), *map(drift, VALUES))


def broken_rule(settings: MonitorSettings, prefix: str = "") -> Column:
    """The kind of the first threshold rule that a window's means break, '' if none; a mean at a threshold breaks none."""
    kinds = []
    for rule in rules.MONITOR_RULES:
        beyond = F.col(prefix + rule.metric) - rule.threshold(settings)
        kinds.append(F.when((beyond if rule.op == ">" else -beyond) > NOISE, F.lit(rule.kind)))
    return F.coalesce(*kinds, F.lit(""))


def damaged_windows(compared: DataFrame, settings: MonitorSettings) -> DataFrame:
    """Windows that lost readings: their full metrics, and the rule they broke before and break now."""
    lost = compared.where("live_reading_count < reading_count")
    return lost.select(*WINDOW_METRIC_COLUMNS, broken_rule(settings, "live_").alias("old_rule_kind"), broken_rule(settings).alias("rule_kind"))


def live_results(compared: DataFrame) -> DataFrame:
    """The final metrics of each window as the monitor left them."""
    return compared.where("live_reading_count > 0").select(*WINDOW_KEY, "window_end", *(F.col(f"live_{name}").alias(name) for name in METRIC_COLUMNS))


def has_results(spark: SparkSession, path: str) -> bool:
    """Whether window metrics are stored in ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def write_results(results: DataFrame, path: str) -> None:
    """Store window metrics by date; a date that is written again is replaced."""
    dated = results.select(*WINDOW_METRIC_COLUMNS, F.to_date("window_start").alias("window_date"))
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("window_date").parquet(path)


def repair(damaged: DataFrame, results_path: str, outbox_path: str, settings: MonitorSettings = MonitorSettings()) -> None:
    """Put ``damaged`` windows into stored results, and alert on those that turn out abnormal.

    Only dates with damaged windows are written again, from a copy made first.  An alert's id follows from its
    window, so a further run replaces results and alerts by the same ones.
    """
    spark = damaged.sparkSession
    stored = spark.read.parquet(results_path)
    dates = damaged.select(F.to_date("window_start").alias("window_date")).distinct()
    same = [F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in WINDOW_KEY]
    touched = stored.join(dates, "window_date", "left_semi").alias("old")
    others = touched.join(damaged.alias("new"), same, "left_anti").select(*WINDOW_METRIC_COLUMNS)
    write_results(materialize(others.unionByName(damaged.select(*WINDOW_METRIC_COLUMNS)), "repaired"), results_path)
    found = rules.apply_rules(damaged.where("old_rule_kind = '' and rule_kind <> ''"), settings)
    verdicts = found.withColumns({"is_ml_anomaly": F.lit(False), "anomaly_score": F.lit(0.0)})
    records = output.processed_records(verdicts, output.clock_text(), REPAIR_BATCH)
    alerts.write_outbox(alerts.build_alert_outbox(records, settings), outbox_path)


# DuckDB statements of the same queries; ``pairs`` holds each cleaned reading in each of its windows.
PAIRS_SQL = f"""
WITH s AS (
  SELECT epoch_us(TIMESTAMP '1970-01-01' + CAST(max(value) FILTER (setting = 'window_duration') AS INTERVAL)) AS w_us,
    epoch_us(TIMESTAMP '1970-01-01' + CAST(max(value) FILTER (setting = 'slide_duration') AS INTERVAL)) AS s_us,
    CAST(max(value) FILTER (setting = 'watermark_delay') AS INTERVAL) AS delay
  FROM monitor_settings),
files AS (
  SELECT source_file, (row_number() OVER (ORDER BY min(landed_at), source_file) - 1) // 10 AS batch_id
  FROM vital_readings GROUP BY source_file),
c AS (SELECT c.*, f.batch_id FROM ({CLEAN_READINGS_WITHOUT_RANGES_SQL}) c JOIN files f USING (source_file)),
latest AS (SELECT f.batch_id, max(c.event_time) AS latest FROM files f LEFT JOIN c USING (source_file) GROUP BY f.batch_id),
marks AS (
  SELECT batch_id, max(latest) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - s.delay AS mark
  FROM latest CROSS JOIN s),
pairs AS (
  SELECT c.*, make_timestamp((epoch_us(c.event_time) // s_us - k) * s_us) AS window_start,
    coalesce((epoch_us(c.event_time) // s_us - k) * s_us + w_us > epoch_us(mark), true) AS counted
  FROM c JOIN marks USING (batch_id) CROSS JOIN s CROSS JOIN range(0, 1000) t(k)
  WHERE k * s_us < w_us AND epoch_us(c.event_time) < (epoch_us(c.event_time) // s_us - k) * s_us + w_us)
"""

LATE_READINGS_DROPPED_SQL = f"""{PAIRS_SQL}
SELECT patient_id, age_group, window_start, event_time, source_file, batch_id FROM pairs WHERE NOT counted
"""

WINDOW_CHANGELOG_SQL = f"""{PAIRS_SQL},
touched AS (SELECT DISTINCT patient_id, age_group, window_start, batch_id FROM pairs WHERE counted)
SELECT t.patient_id, t.age_group, t.window_start, t.window_start + (SELECT to_microseconds(w_us) FROM s) AS window_end,
  {", ".join(f"avg({v}) AS {name}" for name, v in MEANS)}, count(*) AS reading_count,
  {", ".join(f"max({v}) AS {name}" for name, v in PEAKS)}, t.batch_id
FROM touched t JOIN pairs p ON p.counted AND p.patient_id = t.patient_id AND p.age_group IS NOT DISTINCT FROM t.age_group
  AND p.window_start = t.window_start AND p.batch_id <= t.batch_id
GROUP BY t.patient_id, t.age_group, t.window_start, t.batch_id
"""


def _drift_sql(name: str, vital: str, how: str) -> str:
    full, live = f"{how}({vital})", f"{how}({vital}) FILTER (counted)"
    return f"CASE WHEN abs({live} - {full}) <= 1e-9 * abs({full}) THEN 0 ELSE {live} - {full} END AS {name}_drift"


WINDOW_METRICS_DRIFT_SQL = f"""{PAIRS_SQL}
SELECT patient_id, age_group, window_start, count(*) FILTER (counted) AS stream_readings,
  count(*) FILTER (NOT counted) AS dropped_readings,
  {", ".join([_drift_sql(*x, "avg") for x in MEANS] + [_drift_sql(*x, "max") for x in PEAKS])}
FROM pairs GROUP BY patient_id, age_group, window_start
"""
