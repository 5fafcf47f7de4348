"""One micro-batch of the live monitor: what it writes, sends, reports and leaves behind."""

from __future__ import annotations

import os

from vitalwatch.config import MonitorSettings
from vitalwatch.operators import output
from vitalwatch.plans import batch_jobs
from vitalwatch.streaming.monitor import process_batch


def test_an_empty_batch_writes_and_reports_nothing(spark, sf0001, scratch_dir):
    windows = batch_jobs.window_metrics(spark, sf0001).limit(0)
    paths = [os.path.join(scratch_dir, name) for name in ("processed", "outbox")]
    reports = []
    process_batch(windows, 0, MonitorSettings(), *paths, report=lambda *x: reports.append(x))
    assert not reports and not any(map(os.path.exists, paths))
