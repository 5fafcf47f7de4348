"""All-clears: telling caregivers that a window they were alerted about turned out normal.

Later readings can bring a window's means back within the thresholds after its alert was sent.  Such a window
is a false alarm, unless another abnormal window of the patient covers part of the same time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.functions.timeparse import format_window_bound, parse_window_bound
from vitalwatch.operators.alerts import DEFAULT_PATIENT, alert_id, deliver_alerts
from vitalwatch.operators.receipts import delivered_by_window
from vitalwatch.operators.state import CURRENT_WINDOW_STATE_SQL

#: What became of each all-clear that was sent or tried.
SENT = "alert_id string, batch_id long, patient_id string, delivered boolean, receipt string, error string, sent_at timestamp"
SUBJECT = "ALL CLEAR: Patient %s"
MESSAGE = "Readings from %s to %s UTC are normal after all.\nAlerts about this time: %d, the last one at %s UTC."

SPAN = ["patient_id", "window_start", "window_end"]


def _by_slot(spans: DataFrame, slot_seconds: int) -> DataFrame:
    """Each distinct span of a patient's time, once for every slot of ``slot_seconds`` that it touches."""
    first, last = (F.floor(F.unix_seconds(bound) / slot_seconds) for bound in ("window_start", "window_end"))
    return spans.select(*SPAN).distinct().withColumn("slot", F.explode(F.sequence(first, last)))


def false_alarms(current: DataFrame, receipts: DataFrame, slot_seconds: int = 300) -> DataFrame:
    """Normal windows with delivered alerts and no abnormal window of the same patient at the same time.

    ``current`` holds the latest revision of every window.  Spans are compared within slots of time, about as long
    as a window, so a patient with very many windows is spread over as many keys.
    """
    windows = current.select(
        "patient_id", "age_group", parse_window_bound(F.col("window_start")).alias("window_start"),
        parse_window_bound(F.col("window_end")).alias("window_end"), "is_anomaly",
    )
    told = delivered_by_window(receipts).drop("first_alert_at").alias("t")
    same = [F.col(f"w.{k}").eqNullSafe(F.col(f"t.{k}")) for k in ("patient_id", "age_group", "window_start")]
    normal = windows.where(~F.col("is_anomaly")).alias("w").join(told, same)
    normal = normal.select("w.patient_id", "w.age_group", "w.window_start", "w.window_end", "t.alerts", "t.last_alert_at")
    abnormal = _by_slot(windows.where("is_anomaly"), slot_seconds).alias("a")
    shared = F.greatest("n.window_start", "a.window_start") < F.least("n.window_end", "a.window_end")
    at_once = (F.col("n.patient_id") == F.col("a.patient_id")) & (F.col("n.slot") == F.col("a.slot")) & shared
    troubled = _by_slot(normal, slot_seconds).alias("n").join(abnormal, at_once, "left_semi").select(*SPAN).distinct()
    return normal.join(troubled, SPAN, "left_anti").select("patient_id", "age_group", "window_start", "window_end", "alerts", "last_alert_at")


def all_clears(alarms: DataFrame) -> DataFrame:
    """A message for each of the false ``alarms``, laid out like the alert outbox.

    Its id follows from the window and the alerts it takes back, so an alert that is delivered later gets a new one.
    """
    text = {name: format_window_bound(F.col(name)) for name in ("window_start", "window_end", "last_alert_at")}
    taken_back = F.concat_ws("/", text["window_start"], F.unix_micros("last_alert_at").cast("string"))
    return alarms.select(
        alert_id(F.col("alerts"), F.col("patient_id"), F.col("age_group"), taken_back).alias("alert_id"),
        F.lit(None).cast("long").alias("batch_id"),
        "patient_id",
        F.format_string(SUBJECT, F.coalesce("patient_id", F.lit(DEFAULT_PATIENT))).alias("subject"),
        F.format_string(MESSAGE, text["window_start"], text["window_end"], F.col("alerts"), text["last_alert_at"]).alias("message"),
    )


def withdraw(alarms: DataFrame, log_path: str, sender: Callable[[str, str, str], str] | None = None) -> None:
    """Send an all-clear for each of the false ``alarms`` that has none yet, and add what became of it to the log.

    A failed send is logged and tried again by the next run.  A task that Spark repeats may send an all-clear again,
    with the same id.
    """
    spark = alarms.sparkSession
    spark.createDataFrame([], SENT).write.mode("ignore").parquet(log_path)
    done = spark.read.schema(SENT).parquet(log_path).where("delivered")
    waiting = all_clears(alarms).join(done, "alert_id", "left_anti")
    deliver_alerts(waiting, sender).withColumn("sent_at", F.current_timestamp()).write.mode("append").parquet(log_path)


# DuckDB statement of the false alarms.
FALSE_ALARMS_SQL = f"""
WITH delivered AS (
  SELECT DISTINCT receipt_id, patient_id, age_group, CAST(window_start AS TIMESTAMP) AS s, attempted_at
  FROM alert_receipts WHERE message_id IS NOT NULL),
windows AS (
  SELECT patient_id, age_group, is_anomaly, CAST(window_start AS TIMESTAMP) AS s, CAST(window_end AS TIMESTAMP) AS e
  FROM ({CURRENT_WINDOW_STATE_SQL}) c)
SELECT w.patient_id, w.age_group, w.s AS window_start, w.e AS window_end, count(*) AS alerts, max(d.attempted_at) AS last_alert_at
FROM windows w JOIN delivered d ON w.patient_id = d.patient_id AND w.age_group IS NOT DISTINCT FROM d.age_group AND w.s = d.s
WHERE NOT w.is_anomaly AND NOT EXISTS (
  SELECT 1 FROM windows a WHERE a.is_anomaly AND a.patient_id = w.patient_id AND a.s < w.e AND w.s < a.e)
GROUP BY w.patient_id, w.age_group, w.s, w.e
"""
