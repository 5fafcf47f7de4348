"""A history of readings without redelivered copies, kept up to date as files land.

Each run takes in only files that no earlier run took in.  Their readings are reduced to distinct ones and
merged into the dates that they touch; other dates stay as they are.  What a run wrote counts only once its
entry stands in the table of runs, so a run that fails midway leaves the history as it was and the next one
takes its files in again.  One writer at a time.
"""

from __future__ import annotations

import functools
import operator
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.operators.clean import PARSED_READINGS_SQL, parse_event_time
from vitalwatch.schema import LANDING_COLUMNS, READING_FIELDS, READING_SCHEMA

ROW = "event_time timestamp, event_date date, first_landed_at timestamp, copies long"


class ReadingsHistory:
    """The history in the folder ``path``: ``readings`` by run and date, ``quarantine`` and ``files`` by run, and ``runs``."""

    RUN = "number long, run string, event_date date"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        spark.createDataFrame([], self.RUN).write.mode("ignore").parquet(f"{self.path}/runs")

    def _runs(self) -> DataFrame:
        """One row for each date that a finished run wrote; a run that wrote none has a row without a date."""
        return self.spark.read.schema(self.RUN).parquet(f"{self.path}/runs")

    def _finished(self, table: str, schema: str) -> DataFrame:
        """The rows of ``table`` that finished runs wrote."""
        done = [row.run for row in self._runs().select("run").distinct().collect()]
        if not done:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(f"{schema}, run string").parquet(f"{self.path}/{table}")
        return stored.where(F.col("run").isin(done)).drop("run")

    def read(self) -> DataFrame:
        """One row for each distinct reading, with its number of copies and when the first of them landed."""
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in READING_SCHEMA)
        newest = self._runs().where("event_date is not null").groupBy("event_date").agg(F.max_by("run", "number").alias("run")).collect()
        if not newest:
            return self.spark.createDataFrame([], f"{fields}, {ROW}")
        stored = self.spark.read.schema(f"{fields}, {ROW}, run string").parquet(f"{self.path}/readings")
        current = functools.reduce(operator.or_, ((F.col("event_date") == row.event_date) & (F.col("run") == row.run) for row in newest))
        return stored.where(current).select(*READING_FIELDS, "event_time", "event_date", "first_landed_at", "copies")

    def quarantine(self) -> DataFrame:
        """Landed rows without a patient id or a valid time, each as it came."""
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in READING_SCHEMA)
        return self._finished("quarantine", f"{fields}, source_file string, landed_at timestamp")

    def take_in(self, landed: DataFrame) -> int:
        """Add the readings of those files of ``landed`` that are new; returns the number of these files."""
        known = self._finished("files", "source_file string")
        run = uuid.uuid4().hex
        own = lambda table: f"{self.path}/{table}/run={run}"
        landed.select("source_file").distinct().join(known, "source_file", "left_anti").write.parquet(own("files"))
        files = self.spark.read.schema("source_file string").parquet(own("files"))
        many = files.count()
        if not many:
            return 0
        rows = parse_event_time(landed.join(files, "source_file", "left_semi"))
        usable = F.col("patient_id").isNotNull() & F.col("event_time").isNotNull()
        rows.where(~usable).select(*READING_FIELDS, *LANDING_COLUMNS).write.parquet(own("quarantine"))
        new = rows.where(usable).withColumns({"event_date": F.to_date("event_time"), "first_landed_at": F.col("landed_at"), "copies": F.lit(1)})
        dates = [row.event_date for row in new.select("event_date").distinct().collect()]
        both = new.select(*READING_FIELDS, "event_time", "event_date", "first_landed_at", "copies").unionByName(self.read().where(F.col("event_date").isin(dates)))
        merged = both.groupBy(*READING_FIELDS, "event_time", "event_date").agg(F.min("first_landed_at").alias("first_landed_at"), F.sum("copies").alias("copies"))
        merged.write.partitionBy("event_date").parquet(own("readings"))
        number = (self._runs().agg(F.max("number")).first()[0] or 0) + 1
        self.spark.createDataFrame([(number, run, date) for date in dates or [None]], self.RUN).coalesce(1).write.mode("append").parquet(f"{self.path}/runs")
        return many


# DuckDB statement of the whole history over ``vital_readings``.
READINGS_HISTORY_SQL = f"""
SELECT {", ".join(READING_FIELDS)}, event_time, CAST(event_time AS DATE) AS event_date,
  min(landed_at) AS first_landed_at, count(*) AS copies
FROM ({PARSED_READINGS_SQL}) p
WHERE patient_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY {", ".join(READING_FIELDS)}, event_time
"""
