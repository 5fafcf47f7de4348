"""The landed raw zone read as a rate-limited file stream.

Files are admitted oldest first by modification time, at most ``max_files`` per micro-batch,
from every nested folder, with the declared ten-field schema.  The file each row came from
and that file's landing time come from the file source's ``_metadata`` column, so a row
keeps where it landed without any extra read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.schema import READING_FIELDS, READING_SCHEMA


def stream_landed_readings(spark: SparkSession, raw_path: str, max_files: int = 10) -> DataFrame:
    """Streaming readings with ``source_file`` (relative to ``raw_path``) and ``landed_at``."""
    root = raw_path.rstrip("/")
    stream = (
        spark.readStream.schema(READING_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files)
        .option("maxFileAge", "36500d")
        .json(root)
    )
    path = F.col("_metadata.file_path")
    relative = F.regexp_extract(path, "^(?:file:)?/*" + _escape(root.lstrip("/")) + "/(.*)$", 1)
    return stream.select(
        *READING_FIELDS,
        relative.alias("source_file"),
        F.date_trunc("second", F.col("_metadata.file_modification_time")).alias("landed_at"),
    )


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch)
    return "".join(out)
