"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
import re

import duckdb
import numpy as np
import pandas as pd

TABLES = ["vital_readings", "vital_messages", "processed_windows", "alert_receipts", "monitor_settings"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for col in out.columns:
        series = out[col]
        if isinstance(series.dtype, pd.DatetimeTZDtype):
            out[col] = series.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[col]):
            out[col] = out[col].astype("datetime64[us]")
        if series.dtype == object:
            out[col] = series.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return out


def _key(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return (0, "")
    if value is pd.NaT or value is pd.NA:
        return (0, "")
    return (1, str(value))


NUMBER = re.compile(r"-?\d+\.\d\b")
#: The share of labels that may print a mean near a rounding half-way point otherwise.
ROUNDED_OTHERWISE = 0.05


def _same_but_for_rounding(a, b) -> bool:
    """Whether two texts are equal but for numbers of one decimal that differ by 0.1."""
    if not isinstance(a, str) or not isinstance(b, str) or NUMBER.sub("", a) != NUMBER.sub("", b):
        return False
    return all(abs(float(x) - float(y)) < 0.1001 for x, y in zip(NUMBER.findall(a), NUMBER.findall(b)))


def sort_rows(frame: pd.DataFrame) -> list[tuple]:
    rows = [tuple(r) for r in frame.itertuples(index=False, name=None)]
    inexact = lambda v: isinstance(v, float) or isinstance(v, str) and NUMBER.search(v)
    # Values that may differ in their last digits decide last.
    return sorted(rows, key=lambda r: (tuple(_key(None if inexact(v) else v) for v in r), tuple(_key(v) for v in r)))


def _same(a, b, rel: float) -> bool:
    a_missing = a is None or a is pd.NaT or a is pd.NA or (isinstance(a, float) and math.isnan(a))
    b_missing = b is None or b is pd.NaT or b is pd.NA or (isinstance(b, float) and math.isnan(b))
    if a_missing or b_missing:
        return a_missing and b_missing
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    left, right = sort_rows(_normalise(actual)), sort_rows(_normalise(expected))
    bad = [(a, b) for a, b in zip(left, right) if not all(_same(x, y, rel) for x, y in zip(a, b))]
    rounded = [(a, b) for a, b in bad if all(_same(x, y, rel) or _same_but_for_rounding(x, y) for x, y in zip(a, b))]
    if len(rounded) <= ROUNDED_OTHERWISE * len(left):
        bad = [pair for pair in bad if pair not in rounded]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
