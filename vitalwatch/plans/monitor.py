"""The monitor as a batch job: readings to processed records, the processed table and alerts.

The same per-batch step serves the streaming monitor, where each micro-batch of changed
windows goes through it (see :mod:`vitalwatch.streaming.monitor`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.config import MonitorSettings
from vitalwatch.operators import alerts, forest, output, rules


@dataclass
class BatchResult:
    """What one processed batch wrote, and its counters (read from the write itself)."""

    records: int
    rule_anomalies: int
    ml_anomalies: int
    anomalies: int


def process_windows(
    window_rows: DataFrame,
    settings: MonitorSettings,
    processed_at: str,
    batch_id: int,
    materialized: bool = False,
) -> DataFrame:
    """Rules, outlier model and verdicts for one batch of window metrics: processed rows.

    ``materialized`` says the window rows are already persisted (a streaming micro-batch),
    so the outlier model need not checkpoint them.
    """
    labelled = rules.apply_rules(window_rows, settings)
    scored = forest.detect_outliers(labelled, materialized=materialized)
    return output.processed_records(scored, processed_at, batch_id)


def write_batch(
    processed: DataFrame,
    settings: MonitorSettings,
    processed_path: str,
    outbox_path: str,
    batch_id: int,
    reread: bool = True,
) -> BatchResult:
    """Write the processed rows of batch ``batch_id``, then the alert outbox of its anomalies.

    The table write comes first and any error fails the batch, so no alert refers to rows
    that were not stored.  The counters are observed during the table write.

    With ``reread`` (large batches, such as a backfill) the outbox is built from the stored
    rows, read back with partition pruning on ``batch_id``: scores are not computed twice
    and the outbox depends on durable data only.  A small micro-batch instead keeps its rows
    in memory for the two writes, which avoids listing the growing table on every trigger.
    """
    if reread:
        observed, observation = output.observe_batch_metrics(processed)
        output.write_processed(observed, processed_path)
        counters = observation.get
        stored = output.read_processed(processed.sparkSession, processed_path).where(
            F.col("batch_id") == batch_id
        )
        alerts.write_outbox(alerts.build_alert_outbox(stored, settings), outbox_path)
    else:
        kept = processed.persist()
        try:
            observed, observation = output.observe_batch_metrics(kept)
            output.write_processed(observed, processed_path)
            counters = observation.get
            alerts.write_outbox(alerts.build_alert_outbox(kept, settings), outbox_path)
        finally:
            kept.unpersist()
    return BatchResult(
        records=int(counters.get("records", 0)),
        rule_anomalies=int(counters.get("rule_anomalies", 0)),
        ml_anomalies=int(counters.get("ml_anomalies", 0)),
        anomalies=int(counters.get("anomalies", 0)),
    )
