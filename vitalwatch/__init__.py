"""vitalwatch: anomaly monitoring of patient vital-sign readings on Spark.

The package lands and decodes reading messages, cleans readings, summarises them per
patient over event-time sliding windows, labels abnormal windows with threshold rules and a
distributed isolation forest, and writes processed records and alerts.  Every operator is a
plain ``DataFrame -> DataFrame`` function so the same code serves batch backfills and
Structured Streaming micro-batches.  Importing the package starts no Spark session and reads
no environment variable.
"""

from vitalwatch.config import MonitorSettings
from vitalwatch.schema import READING_SCHEMA

__all__ = ["MonitorSettings", "READING_SCHEMA"]
