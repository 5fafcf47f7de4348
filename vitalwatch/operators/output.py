"""The processed-record layout, audit stamps, batch counters and the processed sink."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalwatch.functions.timeparse import format_window_bound, parse_window_bound
from vitalwatch.operators.rules import LABELLED_WINDOWS_SQL
from vitalwatch.operators.verdicts import combine_verdicts, final_label
from vitalwatch.operators.windows import WINDOW_METRICS_SQL
from vitalwatch.schema import PROCESSED_COLUMNS, PROCESSED_SCHEMA, WINDOW_METRIC_COLUMNS

ISO_CLOCK_FORMAT = "%Y-%m-%dT%H:%M:%S.%f"


def clock_text(clock: dt.datetime | None = None) -> str:
    """A processing time as ISO text without zone, microseconds always shown."""
    clock = clock or dt.datetime.now(dt.timezone.utc)
    if clock.tzinfo is not None:
        clock = clock.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return clock.strftime(ISO_CLOCK_FORMAT)


def add_audit_columns(batch: DataFrame, processed_at: str, batch_id: int) -> DataFrame:
    """Stamp every row with one processing time (a literal, fixed for the batch) and its number."""
    return batch.withColumns({"processed_at": F.lit(processed_at), "batch_id": F.lit(batch_id).cast("long")})


def to_output_layout(labelled: DataFrame) -> DataFrame:
    """Window metrics and rule label in processed layout: text bounds, ``''`` for no label."""
    return labelled.select(
        "patient_id",
        "age_group",
        format_window_bound(F.col("window_start")).alias("window_start"),
        format_window_bound(F.col("window_end")).alias("window_end"),
        *WINDOW_METRIC_COLUMNS[4:],
        F.coalesce(F.col("rule_anomaly"), F.lit("")).alias("rule_anomaly"),
    )


def processed_records(verdicts: DataFrame, processed_at: str, batch_id: int) -> DataFrame:
    """Final processed rows (20 columns) from windows carrying rule and outlier verdicts."""
    combined = final_label(combine_verdicts(verdicts))
    stamped = add_audit_columns(combined, processed_at, batch_id)
    return stamped.select(
        "patient_id",
        "age_group",
        format_window_bound(F.col("window_start")).alias("window_start"),
        format_window_bound(F.col("window_end")).alias("window_end"),
        *WINDOW_METRIC_COLUMNS[4:],
        F.coalesce(F.col("rule_anomaly"), F.lit("")).alias("rule_anomaly"),
        F.coalesce(F.col("is_ml_anomaly"), F.lit(False)).alias("is_ml_anomaly"),
        F.coalesce(F.col("anomaly_score"), F.lit(0.0)).alias("anomaly_score"),
        "is_anomaly",
        "final_anomaly_type",
        "processed_at",
        "batch_id",
    )


def batch_counter_columns():
    return [
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("rule_anomaly").isNotNull() & (F.col("rule_anomaly") != "")).alias("rule_anomalies"),
        F.count_if(F.coalesce(F.col("is_ml_anomaly"), F.lit(False))).alias("ml_anomalies"),
        F.count_if(F.coalesce(F.col("is_anomaly"), F.lit(False))).alias("anomalies"),
    ]


def batch_metrics(processed: DataFrame) -> DataFrame:
    """Per write (``batch_id``, ``processed_at``): records and anomaly counters."""
    return processed.groupBy("batch_id", "processed_at").agg(*batch_counter_columns())


def observe_batch_metrics(processed: DataFrame, name: str = "batch_metrics"):
    """Attach the counters to a batch as an observation, filled in by the write itself.

    Returns ``(observed DataFrame, Observation)``; read ``observation.get`` after the write,
    so the counters cost no extra pass over the written data.
    """
    observation = Observation(name)
    return processed.observe(observation, *batch_counter_columns()), observation


def window_date(window_start_text: Column) -> Column:
    """The date of a window start written as text (a bare date means midnight)."""
    return F.to_date(parse_window_bound(window_start_text))


def write_processed(processed: DataFrame, path: str) -> None:
    """Write processed rows to Parquet partitioned by window date and batch.

    Dynamic partition overwrite replaces exactly the (window_date, batch_id) partitions the
    rows touch, so writing a replayed batch again replaces its earlier output.  Errors are
    raised, never swallowed.
    """
    (
        processed.withColumn("window_date", window_date(F.col("window_start")))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("window_date", "batch_id")
        .parquet(path)
    )


def read_processed(spark, path: str) -> DataFrame:
    """Read a processed table back with its declared schema (``batch_id`` stays bigint)."""
    schema = T.StructType(list(PROCESSED_SCHEMA.fields) + [T.StructField("window_date", T.DateType())])
    return spark.read.schema(schema).parquet(path).select(*PROCESSED_COLUMNS, "window_date")


# DuckDB statements of the processed-table queries, used as test oracles.
BATCH_METRICS_SQL = """
SELECT batch_id, processed_at, count(*) AS records,
  count(*) FILTER (WHERE rule_anomaly <> '') AS rule_anomalies,
  count(*) FILTER (WHERE is_ml_anomaly) AS ml_anomalies,
  count(*) FILTER (WHERE is_anomaly) AS anomalies
FROM processed_windows GROUP BY batch_id, processed_at
"""

WRITE_PROCESSED_RECORDS_SQL = """
WITH p AS (SELECT *, CAST(TRY_CAST(window_start AS TIMESTAMP) AS DATE) AS window_date FROM processed_windows)
SELECT * FROM p
QUALIFY processed_at = max(processed_at) OVER (PARTITION BY window_date, batch_id)
"""

CONTAMINATION_CUTOFF_SQL = """
SELECT batch_id, processed_at, count(*) AS scored_rows, quantile_cont(anomaly_score, 0.05) AS cutoff
FROM processed_windows WHERE anomaly_score <> 0.0 GROUP BY batch_id, processed_at
"""


def _layout_sql():
    add_audit = f"""
SELECT patient_id, age_group, window_start, '2025-06-09T00:00:00.000001' AS processed_at,
  CAST(7 AS BIGINT) AS batch_id
FROM ({WINDOW_METRICS_SQL}) w
"""
    layout = f"""
SELECT patient_id, age_group,
  strftime(window_start, '%Y-%m-%d %H:%M:%S') AS window_start,
  strftime(window_end, '%Y-%m-%d %H:%M:%S') AS window_end,
  avg_hr, avg_bp_systolic, avg_bp_diastolic, avg_glucose, avg_spo2, reading_count,
  max_hr, max_glucose, max_bp_systolic, coalesce(rule_anomaly, '') AS rule_anomaly
FROM ({LABELLED_WINDOWS_SQL}) l
"""
    return add_audit, layout


ADD_AUDIT_COLUMNS_SQL, TO_OUTPUT_LAYOUT_SQL = _layout_sql()


def replayed_batches(processed: DataFrame) -> DataFrame:
    """Micro-batches written more than once, and whether every write carried the same rows.

    Each write (``batch_id``, ``processed_at``) is summarised by its row count and an
    order-independent fingerprint: the sum of a 64-bit hash of every row without
    ``processed_at``, kept as a decimal so it never overflows.  Both steps are plain grouped
    aggregates with partial aggregation; no write is ever held whole in one task.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in PROCESSED_COLUMNS if c != "processed_at"])
    writes = processed.groupBy("batch_id", "processed_at").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(row_hash.cast("decimal(38,0)")).alias("fingerprint")
    )
    per_batch = writes.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("writes"),
        F.min("processed_at").alias("first_processed_at"),
        F.max("processed_at").alias("last_processed_at"),
        F.min("rows").alias("min_rows"),
        F.max("rows").alias("max_rows"),
        F.count_distinct("rows", "fingerprint").alias("_variants"),
    )
    return per_batch.where(F.col("writes") > 1).select(
        "batch_id",
        "writes",
        "first_processed_at",
        "last_processed_at",
        "min_rows",
        "max_rows",
        (F.col("_variants") == 1).alias("identical"),
    )


_ROW_TEXT_SQL = " || '|' || ".join(
    f"coalesce(CAST({c} AS VARCHAR), '-')" for c in PROCESSED_COLUMNS if c != "processed_at"
)

# DuckDB statement of the replayed-batch report: each write fingerprinted by its sorted rows.
REPLAYED_BATCHES_SQL = f"""
WITH w AS (
  SELECT batch_id, processed_at, count(*) AS rows,
    md5(string_agg({_ROW_TEXT_SQL}, chr(10) ORDER BY {_ROW_TEXT_SQL})) AS fingerprint
  FROM processed_windows GROUP BY batch_id, processed_at)
SELECT batch_id, count(*) AS writes, min(processed_at) AS first_processed_at,
  max(processed_at) AS last_processed_at, min(rows) AS min_rows, max(rows) AS max_rows,
  count(DISTINCT (rows, fingerprint)) = 1 AS identical
FROM w GROUP BY batch_id HAVING count(*) > 1
"""
