"""What became of each alert, from the log of send attempts.

An attempt names its alert by batch, patient, age group and window start.  Those give the
alert's id, so attempts are summed up per id before they meet the outbox.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.functions.timeparse import format_window_bound, parse_window_bound
from vitalwatch.operators.alerts import BUILD_ALERT_OUTBOX_SQL, alert_id, deliver_alerts

RECEIPTS = (
    "receipt_id string, attempted_at timestamp, batch_id long, patient_id string, age_group string, "
    "window_start string, message_id string, error string"
)


def delivered_by_window(receipts: DataFrame) -> DataFrame:
    """Per patient, age group and window start: the number of delivered ``alerts``, and when the first and last went out.

    A receipt that is logged twice is one alert.
    """
    distinct = receipts.where("message_id is not null").groupBy("receipt_id").agg(
        *(F.first(x).alias(x) for x in ("patient_id", "age_group", "window_start", "attempted_at"))
    )
    return distinct.groupBy("patient_id", "age_group", parse_window_bound(F.col("window_start")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("alerts"), F.min("attempted_at").alias("first_alert_at"), F.max("attempted_at").alias("last_alert_at")
    )


def with_attempts(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """``outbox`` with the number of ``attempts`` to send each alert and whether one was ``delivered``.

    A receipt that is logged twice is one attempt; attempts that match no alert are ignored.
    """
    start = format_window_bound(parse_window_bound(F.col("window_start")))
    tried = receipts.groupBy(
        alert_id(F.col("batch_id"), F.col("patient_id"), F.col("age_group"), start).alias("alert_id")
    ).agg(F.count_distinct("receipt_id").alias("attempts"), F.max(F.col("message_id").isNotNull()).alias("delivered"))
    return outbox.join(tried, "alert_id", "left").withColumns(
        {"attempts": F.coalesce("attempts", F.lit(0)), "delivered": F.coalesce("delivered", F.lit(False))}
    )


def delivery_report(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per micro-batch: alerts built, delivered, failed (only failed attempts) and unsent."""
    delivered, tried = F.col("delivered"), F.col("attempts") > 0
    return with_attempts(outbox, receipts).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("built"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(~delivered & tried).alias("failed"),
        F.count_if(~tried).alias("unsent"),
    )


def undelivered(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Outbox alerts without a successful attempt, with the number of ``attempts`` so far."""
    return with_attempts(outbox, receipts).where(~F.col("delivered")).select(*outbox.columns, "attempts")


def send_again(alerts: DataFrame, sender: Callable[[str, str, str], str] | None = None) -> DataFrame:
    """Send ``alerts`` and return a receipt for each attempt, laid out like the log of attempts.

    Sending happens when the receipts are written; a failed send is recorded and the rest go on.
    """
    sent = deliver_alerts(alerts, sender).select("alert_id", "receipt", "error")
    return sent.join(alerts.select("alert_id", "batch_id", "patient_id", "age_group", "window_start"), "alert_id").select(
        F.expr("uuid()").alias("receipt_id"),
        F.current_timestamp().alias("attempted_at"),
        "batch_id",
        "patient_id",
        "age_group",
        "window_start",
        F.col("receipt").alias("message_id"),
        "error",
    )


# DuckDB statements of the same queries.
_TRIED_SQL = f"""
SELECT o.*, count(DISTINCT r.receipt_id) AS attempts, coalesce(bool_or(r.message_id IS NOT NULL AND r.receipt_id IS NOT NULL), false) AS delivered
FROM ({BUILD_ALERT_OUTBOX_SQL}) o LEFT JOIN alert_receipts r
  ON o.batch_id = r.batch_id AND o.patient_id = r.patient_id AND o.age_group IS NOT DISTINCT FROM r.age_group
  AND CAST(o.window_start AS TIMESTAMP) = CAST(r.window_start AS TIMESTAMP)
GROUP BY ALL
"""

UNDELIVERED_ALERTS_SQL = f"SELECT * EXCLUDE (delivered) FROM ({_TRIED_SQL}) t WHERE NOT delivered"

DELIVERY_REPORT_SQL = f"""
SELECT batch_id, count(*) AS built, count(*) FILTER (delivered) AS delivered,
  count(*) FILTER (NOT delivered AND attempts > 0) AS failed, count(*) FILTER (attempts = 0) AS unsent
FROM ({_TRIED_SQL}) t GROUP BY batch_id
"""
