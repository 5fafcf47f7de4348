"""The readings history: against a DuckDB statement, and its laws over several runs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.frames import assert_same_rows, duck
from vitalwatch.operators.history import READINGS_HISTORY_SQL, ReadingsHistory
from vitalwatch.plans import batch_jobs


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_matches_duckdb(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(batch_jobs.build_readings_history(spark, data).toPandas(), duck(data).sql(READINGS_HISTORY_SQL).df())


def test_runs_in_any_order_give_one_history(spark, sf0001, scratch_dir):
    rows = spark.read.parquet(f"{sf0001}/vital_readings.parquet")
    part = F.crc32(F.col("source_file").cast("binary")) % 3
    whole = ReadingsHistory(spark, os.path.join(scratch_dir, "whole"))
    files = rows.select("source_file").distinct().count()
    assert whole.take_in(rows) == files
    parts = ReadingsHistory(spark, os.path.join(scratch_dir, "parts"))
    assert sum(parts.take_in(rows.where(part == k)) for k in (2, 0, 1)) == files
    assert parts.take_in(rows) == parts.take_in(rows.where(part == 1)) == 0
    assert_same_rows(parts.read().toPandas(), whole.read().toPandas())
    assert parts.quarantine().count() == whole.quarantine().count() > 0
    assert parts.read().agg(F.sum("copies")).first()[0] + parts.quarantine().count() == rows.count()


def test_a_failed_run_leaves_the_history_as_it_was(spark, sf0001, scratch_dir, monkeypatch):
    rows = spark.read.parquet(f"{sf0001}/vital_readings.parquet")
    part = F.crc32(F.col("source_file").cast("binary")) % 2
    history = ReadingsHistory(spark, scratch_dir + "/history")
    history.take_in(rows.where(part == 0))
    before = history.read().count(), history.quarantine().count()
    with monkeypatch.context() as patch:
        numbered = history._runs
        calls = []

        def runs():
            calls.append(1)
            if len(calls) > 2:  # the data is written by then
                raise OSError("made up for the test")
            return numbered()

        patch.setattr(history, "_runs", runs)
        with pytest.raises(OSError):
            history.take_in(rows)
    assert (history.read().count(), history.quarantine().count()) == before
    assert history.take_in(rows) == rows.where(part == 1).select("source_file").distinct().count()
    assert history.read().agg(F.sum("copies")).first()[0] + history.quarantine().count() == rows.count()
