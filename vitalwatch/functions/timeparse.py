"""Parsing of reading timestamps.

A reading's time is valid only in the ISO 8601 instant layout the devices send:
``YYYY-MM-DDTHH:MM:SS``, an optional fraction of 1 to 6 digits, then ``Z`` or a ``+HH:MM`` /
``-HH:MM`` offset, with white space around it ignored.  The layout is checked with a regular
expression first, because Spark's own string-to-timestamp cast also accepts other shapes
(a space instead of ``T``, a missing offset, long fractions).  Impossible dates such as
June 31 fail the parse and give NULL; nothing throws under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout of an event time text.
ISO_INSTANT_PATTERN = r"^\s*\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\s*$"


def parse_instant(text: Column) -> Column:
    """The UTC instant written in ``text``, or NULL if it is not a valid ISO 8601 instant."""
    parsed = F.try_to_timestamp(F.trim(text))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), parsed)


def parse_window_bound(text: Column) -> Column:
    """A window bound written ``YYYY-MM-DD HH:MM:SS``, or a bare date meaning midnight."""
    return F.try_to_timestamp(text)


def format_window_bound(ts: Column) -> Column:
    """Window bound as text ``YYYY-MM-DD HH:MM:SS`` (session time zone is UTC)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
