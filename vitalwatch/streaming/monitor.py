"""The streaming monitor: landed files to processed records and alerts, per micro-batch.

Readings are read as a file stream, cleaned, watermarked and aggregated into window state in
update mode.  Each micro-batch of changed windows goes to :func:`process_batch` through
``foreachBatch``:

1. the batch is persisted and counted once; an empty batch writes and sends nothing;
2. rules, the outlier model (fitted on this batch's changed windows) and verdicts run as
   DataFrame work on the executors, stamped with one clock value and the batch number;
3. the rows are written to the processed table, partitioned by window date and batch, with
   dynamic overwrite, so a batch replayed after a failure replaces its own partitions;
4. only after that write succeeds, the alert outbox of the batch is written, keyed by a
   stable alert id;
5. the batch's counters are stored beside the processed table, where :func:`read_counters` finds
   them while the monitor runs;
6. with a ``sender``, the outbox alerts of the batch are sent from the executors and their
   receipts stored beside the outbox; a replayed batch sends its alerts again.

Offsets and window state live in the checkpoint, so a stopped or killed monitor resumes
where the last committed batch ended.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import astuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalwatch.config import MonitorSettings
from vitalwatch.operators import alerts
from vitalwatch.operators.output import clock_text
from vitalwatch.plans.monitor import BatchResult, process_windows, write_batch
from vitalwatch.streaming.readings import stream_landed_readings
from vitalwatch.streaming.windows import prepare_session, windowed_metrics_stream

COUNTERS = "batch_id long, records long, rule_anomalies long, ml_anomalies long, anomalies long"


def receipts_path(outbox_path: str) -> str:
    """Where the delivery receipts of an outbox are stored."""
    return outbox_path.rstrip("/") + "-receipts"


def counters_path(processed_path: str) -> str:
    """Where the counters of each micro-batch are stored."""
    return processed_path.rstrip("/") + "-counters"


def write_counters(spark: SparkSession, batch_id: int, counters: BatchResult, path: str) -> None:
    """Store one micro-batch's counters; a replayed batch replaces its own."""
    row = spark.createDataFrame([(batch_id, *astuple(counters))], COUNTERS).coalesce(1)
    row.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def read_counters(spark: SparkSession, processed_path: str) -> DataFrame:
    """Windows and anomalies of each non-empty micro-batch so far, stopped and restarted runs included."""
    columns = COUNTERS.replace(" long", "").split(", ")
    return spark.read.schema(COUNTERS).parquet(counters_path(processed_path)).select(*columns)


def process_batch(
    batch: DataFrame,
    batch_id: int,
    settings: MonitorSettings,
    processed_path: str,
    outbox_path: str,
    clock: Callable[[], dt.datetime] | None = None,
    sender: Callable[[str, str, str], str] | None = None,
    report: Callable[[int, BatchResult], None] | None = None,
) -> None:
    """Rules, outlier model, processed write, outbox and delivery for one micro-batch of windows.

    ``sender(alert_id, subject, message)`` runs on the executors; without one, alerts stay in
    the outbox.  ``report(batch_id, counters)`` is called once everything is written.
    """
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if batch.count() == 0:
            return
        processed_at = clock_text(clock() if clock else None)
        processed = process_windows(batch, settings, processed_at, batch_id, materialized=True)
        result = write_batch(processed, settings, processed_path, outbox_path, batch_id, reread=False)
        write_counters(batch.sparkSession, batch_id, result, counters_path(processed_path))
        if sender:
            outbox = alerts.read_outbox(batch.sparkSession, outbox_path).where(F.col("batch_id") == batch_id)
            alerts.write_receipts(alerts.deliver_alerts(outbox, sender), receipts_path(outbox_path))
        if report:
            report(batch_id, result)
    finally:
        batch.unpersist()


def start_monitor(
    spark: SparkSession,
    raw_path: str,
    processed_path: str,
    outbox_path: str,
    checkpoint: str,
    settings: MonitorSettings = MonitorSettings(),
    max_files: int = 10,
    trigger: dict | None = None,
    clock: Callable[[], dt.datetime] | None = None,
    sender: Callable[[str, str, str], str] | None = None,
    report: Callable[[int, BatchResult], None] | None = None,
) -> StreamingQuery:
    """Start the monitor over a raw folder; returns the running query.  See :func:`process_batch`."""
    prepare_session(spark)
    readings = stream_landed_readings(spark, raw_path, max_files)
    metrics = windowed_metrics_stream(readings, settings)
    return (
        metrics.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(
            lambda batch, batch_id: process_batch(
                batch, batch_id, settings, processed_path, outbox_path, clock, sender, report
            )
        )
        .trigger(**(trigger or {"processingTime": "30 seconds"}))
        .start()
    )
