"""Readers for the monitor's Parquet tables in a data folder.

Each table is one Parquet file ``<folder>/<name>.parquet``.  Reads only declare the file;
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalwatch.config import MonitorSettings


def balanced(frame: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when it would leave over three quarters of the cores idle.

    A table stored as one large row group is read by a single task, which then also runs
    all per-row work before the first shuffle.  Large inputs split into many partitions
    already, and are returned unchanged, so no shuffle is added where it buys little.
    """
    cores = frame.sparkSession.sparkContext.defaultParallelism
    if frame.rdd.getNumPartitions() * 4 >= cores:
        return frame
    return frame.repartition(cores)


def stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return balanced(stored(spark, folder, name))


def vital_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Landed readings: the ten message fields plus ``source_file`` and ``landed_at``."""
    return table(spark, folder, "vital_readings")


def vital_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Queue deliveries: ``message_id, sent_at, received_at, receive_count, body``."""
    return table(spark, folder, "vital_messages")


def processed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The processed changelog written by the monitor, one row per window revision."""
    return table(spark, folder, "processed_windows")


def alert_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """The log of attempts to send alerts."""
    return table(spark, folder, "alert_receipts")


def monitor_settings(spark: SparkSession, folder: str) -> MonitorSettings:
    return MonitorSettings.from_table(stored(spark, folder, "monitor_settings"))
