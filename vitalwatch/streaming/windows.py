"""Watermarked sliding-window metrics kept as streaming state.

The aggregate runs in update mode: each micro-batch emits the windows its readings changed,
with their values over all counted readings so far.  A reading is not counted in a window
that ends at or before the watermark of the previous batch (greatest event time seen minus
the delay); Spark evicts such windows from the state store.  Sinks are ``foreachBatch``
writes partitioned by batch number with dynamic overwrite, so a batch replayed after a
restart replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalwatch.config import MonitorSettings
from vitalwatch.operators.clean import clean_readings_without_ranges
from vitalwatch.operators.windows import window_column, window_metrics
from vitalwatch.schema import WINDOW_KEY, WINDOW_METRIC_COLUMNS


def prepare_session(spark: SparkSession) -> None:
    """Streaming settings of the monitor: UTC, and no extra batches that carry no data.

    Without data-less batches every micro-batch number belongs to admitted files; the
    watermark still advances and state is still evicted in the next batch with data.  With one
    stateful operator a query, late readings are judged by the newest watermark.
    """
    spark.conf.set("spark.sql.streaming.statefulOperator.allowMultiple", "false")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")


def windowed_metrics_stream(readings_stream: DataFrame, settings: MonitorSettings) -> DataFrame:
    """Cleaned, watermarked window metrics of a readings stream (for update mode)."""
    cleaned = clean_readings_without_ranges(readings_stream).withWatermark("event_time", settings.watermark_delay)
    return window_metrics(cleaned, settings)


def write_changelog_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch of window revisions under its batch number (idempotent)."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def start_window_changelog(
    readings_stream: DataFrame,
    settings: MonitorSettings,
    changelog_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the window aggregate, writing every emitted revision with its batch number."""
    metrics = windowed_metrics_stream(readings_stream, settings)
    return (
        metrics.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_changelog_batch(batch, batch_id, changelog_path))
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
        .start()
    )


CHANGELOG_SCHEMA = (
    "patient_id string, age_group string, window_start timestamp, window_end timestamp, avg_hr double, "
    "avg_bp_systolic double, avg_bp_diastolic double, avg_glucose double, avg_spo2 double, "
    "reading_count bigint, max_hr double, max_glucose double, max_bp_systolic double, batch_id bigint"
)


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHANGELOG_SCHEMA).parquet(path).select(*WINDOW_METRIC_COLUMNS, "batch_id")


def final_window_values(changelog: DataFrame) -> DataFrame:
    """The last revision of every window: its row with the highest batch number."""
    latest = changelog.groupBy(*WINDOW_KEY).agg(
        F.max_by(F.struct(*WINDOW_METRIC_COLUMNS), F.col("batch_id")).alias("r")
    )
    return latest.select("r.*")


def late_readings_dropped(admitted: DataFrame, settings: MonitorSettings) -> DataFrame:
    """(reading, window) pairs the watermark kept out of the aggregate.

    ``admitted`` holds the readings as the stream admitted them, with ``batch_id``.  The
    watermark of batch ``k`` is the greatest event time of all earlier batches minus the delay.
    One row per cleaned reading and each of its windows ending at or before that watermark.
    The per-batch maxima are one small row per batch, so the running maximum is cheap.
    """
    cleaned = clean_readings_without_ranges(admitted)
    per_batch = cleaned.groupBy("batch_id").agg(F.max("event_time").alias("_max"))
    earlier = Window.orderBy("batch_id").rangeBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(
        "batch_id",
        (F.max("_max").over(earlier) - F.expr(f"INTERVAL {settings.watermark_seconds} SECONDS")).alias("_wm"),
    )
    pairs = cleaned.join(marks, "batch_id").where(F.col("_wm").isNotNull())
    pairs = pairs.withColumn("_w", window_column(settings))
    return pairs.where(F.col("_w.end") <= F.col("_wm")).select(
        "patient_id",
        "age_group",
        F.col("_w.start").alias("window_start"),
        "event_time",
        "source_file",
        "batch_id",
    )
