"""Monitor settings: window geometry, watermark and rule thresholds.

Settings come from a small key/value table (``setting``, ``value``, ``unit``).  It is
configuration of fixed size, so it is read once on the Spark driver and turned into
literals, which lets Catalyst fold the thresholds into generated code.
"""

from __future__ import annotations

import dataclasses
import re

from pyspark.sql import DataFrame

_INTERVAL = re.compile(r"^\s*(\d+)\s*(second|minute|hour|day)s?\s*$", re.IGNORECASE)
_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def interval_seconds(text: str) -> int:
    """Length of a duration such as ``'5 minutes'`` in seconds."""
    match = _INTERVAL.match(text)
    if not match:
        raise ValueError(f"unsupported duration {text!r}")
    return int(match.group(1)) * _UNIT_SECONDS[match.group(2).lower()]


@dataclasses.dataclass(frozen=True)
class MonitorSettings:
    """Window geometry, lateness bound and the rule thresholds (strict comparisons)."""

    watermark_delay: str = "10 minutes"
    window_duration: str = "5 minutes"
    slide_duration: str = "1 minute"
    heart_rate_min: float = 50.0
    heart_rate_max: float = 120.0
    glucose_min: float = 70.0
    glucose_max: float = 180.0
    bp_systolic_max: float = 140.0
    bp_diastolic_max: float = 90.0
    spo2_min: float = 92.0

    @property
    def window_seconds(self) -> int:
        return interval_seconds(self.window_duration)

    @property
    def slide_seconds(self) -> int:
        return interval_seconds(self.slide_duration)

    @property
    def watermark_seconds(self) -> int:
        return interval_seconds(self.watermark_delay)

    @property
    def window_minutes_text(self) -> str:
        """The window length in words for alert text, e.g. ``'5 minutes'``."""
        seconds = self.window_seconds
        if seconds % 60:
            return f"{seconds} seconds"
        minutes = seconds // 60
        return f"{minutes} minute" if minutes == 1 else f"{minutes} minutes"

    def tumbling(self) -> "MonitorSettings":
        """The same monitor with non-overlapping windows (slide equal to length)."""
        return dataclasses.replace(self, slide_duration=self.window_duration)

    @classmethod
    def from_rows(cls, rows) -> "MonitorSettings":
        values = {}
        fields = {f.name: f for f in dataclasses.fields(cls)}
        for row in rows:
            name, value = row["setting"], row["value"]
            if name not in fields:
                continue
            values[name] = value if fields[name].type == "str" else float(value)
        return cls(**values)

    @classmethod
    def from_table(cls, settings: DataFrame) -> "MonitorSettings":
        """Read settings from a ``monitor_settings`` table (a handful of rows)."""
        return cls.from_rows(settings.select("setting", "value").collect())
