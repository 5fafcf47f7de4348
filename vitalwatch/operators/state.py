"""Current window state from the processed changelog.

The processed table is a changelog: an open window is written again each time it changes,
and a replayed batch writes its rows again.  The current value of a window is its revision
with the highest ``batch_id``, then the latest ``processed_at``.

Reductions use ``max_by`` over a struct, a hash aggregate with partial aggregation before the
exchange, keyed by window (patient, age group, window start as a time), so no group is ever
sorted or held whole in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vitalwatch.functions.timeparse import format_window_bound, parse_window_bound
from vitalwatch.schema import PROCESSED_COLUMNS, PROCESSED_SCHEMA

STATE_KEY = ["patient_id", "age_group", "_ws"]


def _with_time_key(processed: DataFrame) -> DataFrame:
    """Normalise the window bounds to ``YYYY-MM-DD HH:MM:SS`` and add the time key."""
    return processed.withColumns(
        {
            "window_start": format_window_bound(parse_window_bound(F.col("window_start"))),
            "window_end": format_window_bound(parse_window_bound(F.col("window_end"))),
        }
    ).withColumn("_ws", F.col("window_start"))


def latest_revisions(processed: DataFrame) -> DataFrame:
    """One row per window key: the revision with the greatest (batch_id, processed_at)."""
    keyed = _with_time_key(processed)
    reduced = keyed.groupBy(*STATE_KEY).agg(
        F.max_by(F.struct(*PROCESSED_COLUMNS), F.struct("batch_id", "processed_at")).alias("r")
    )
    return reduced.select("r.*")


def current_window_state(processed: DataFrame) -> DataFrame:
    """The latest revision of every window, bounds as ``YYYY-MM-DD HH:MM:SS`` text."""
    return latest_revisions(processed).select(*PROCESSED_COLUMNS)


class WindowStateTable:
    """A current-state table keyed by window, kept as versioned Parquet snapshots.

    ``merge`` reduces the current snapshot together with incoming writes to the latest
    revision per key and writes it as a new version; a row appended to the table of versions
    then makes it current and names the newest write merged so far.  Because a key keeps the
    revision with the greatest (batch_id, processed_at), merging a write again or merging an
    older write after a newer one leaves the table unchanged, and a restart simply resumes
    from the last version.  One writer at a time.
    """

    VERSION = "number long, folder string, batch_id long, processed_at string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.versions = f"{self.path}/versions"
        spark.createDataFrame([], self.VERSION).write.mode("ignore").parquet(self.versions)

    def _current(self) -> Row | None:
        return self.spark.read.schema(self.VERSION).parquet(self.versions).orderBy(F.desc("number")).first()

    def last_merged(self) -> tuple[int, str] | None:
        """(batch_id, processed_at) of the newest write merged so far, or None."""
        current = self._current()
        return None if current is None or current.batch_id is None else (current.batch_id, current.processed_at)

    def read(self) -> DataFrame:
        current = self._current()
        if current is None:
            return self.spark.createDataFrame([], PROCESSED_SCHEMA)
        return self.spark.read.schema(PROCESSED_SCHEMA).parquet(f"{self.path}/{current.folder}")

    def merge(self, writes: DataFrame) -> None:
        """Merge processed writes (any number, any order) into the table."""
        current = self._current()
        incoming = writes.select(*PROCESSED_COLUMNS)
        newest = incoming.agg(F.max(F.struct("batch_id", "processed_at")).alias("m")).first()["m"]
        folder = f"version-{uuid.uuid4().hex}"
        current_window_state(self.read().unionByName(incoming)).write.parquet(f"{self.path}/{folder}")
        merged = [x for x in (self.last_merged(), newest and tuple(newest)) if x]
        row = (current.number + 1 if current else 1, folder, *max(merged, default=(None, None)))
        self.spark.createDataFrame([row], self.VERSION).coalesce(1).write.mode("append").parquet(self.versions)


# DuckDB statement of the current window state over ``processed_windows`` (a test oracle).
CURRENT_WINDOW_STATE_SQL = """
SELECT * REPLACE (
    strftime(TRY_CAST(window_start AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS window_start,
    strftime(TRY_CAST(window_end AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') AS window_end)
FROM processed_windows
QUALIFY row_number() OVER (PARTITION BY patient_id, age_group, TRY_CAST(window_start AS TIMESTAMP)
                           ORDER BY batch_id DESC, processed_at DESC) = 1
"""
