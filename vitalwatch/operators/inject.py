"""Reproducible injection of labelled clinical spikes into readings, for stand-in test data.

Each row draws three uniform numbers from ``xxhash64`` of a seed, a salt and the row's own
values, so a draw depends on neither row order nor partitioning and the same seed always
gives the same output.  A row is chosen with probability ``rate``; a chosen row gets one of
three spike kinds, equally likely, and one vital replaced by a one-decimal value drawn
uniformly from the kind's range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spike kinds: label, vital overwritten, and its inclusive range.
SPIKES = [
    ("Arrhythmia", "heart_rate", 160.0, 220.0),
    ("Glucose Spike", "glucose", 320.0, 500.0),
    ("Hypertensive Crisis", "bp_systolic", 185.0, 220.0),
]
DEFAULT_RATE = 0.05


def _draw(seed: int, salt: int, cols: list[str]) -> Column:
    h = F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(c) for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def inject_anomalies(readings: DataFrame, seed: int = 42, rate: float = DEFAULT_RATE) -> DataFrame:
    """Add ``injected`` and overwrite one vital and ``anomaly_type`` of the chosen rows."""
    cols = readings.columns
    chosen = _draw(seed, 0, cols) < F.lit(rate)
    kind = F.least(F.floor(_draw(seed, 1, cols) * len(SPIKES)), F.lit(len(SPIKES) - 1)).cast("int")
    pick = _draw(seed, 2, cols)
    out = readings.withColumns({"_chosen": chosen, "_kind": kind, "_pick": pick})
    updates = {}
    for i, (label, vital, low, high) in enumerate(SPIKES):
        steps = int(round((high - low) * 10)) + 1
        value = (F.lit(low * 10) + F.floor(F.col("_pick") * steps)) / 10.0
        updates[vital] = F.when(F.col("_chosen") & (F.col("_kind") == i), value).otherwise(F.col(vital))
    labels = F.create_map(*[F.lit(x) for i, (label, _, _, _) in enumerate(SPIKES) for x in (i, label)])
    updates["anomaly_type"] = F.when(F.col("_chosen"), labels[F.col("_kind")]).otherwise(F.col("anomaly_type"))
    updates["injected"] = F.col("_chosen")
    return out.withColumns(updates).drop("_chosen", "_kind", "_pick")
