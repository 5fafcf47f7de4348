"""The raw zone: message bodies landed as JSON Lines text, and scans of it.

Bodies are stored as they came, never through a typed round trip (which would lose unknown
and mistyped fields): each carriage return and line feed becomes a space so that one body is
one line, and nothing else changes.  A streaming landing writes one set of files per
trigger through Spark's file sink, whose commit log makes each batch appear exactly once
and lets a restarted query resume from its checkpoint without losing or repeating one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalwatch.sources.messages import decode_lines, landed_line


#: Lines of a landed file.  Files are read whole, so that a byte order mark at their start is kept.
FILE_LINES = 20_000


def landed_lines(messages: DataFrame, body_col: str = "body") -> DataFrame:
    """One line per delivery: the body with line breaks turned into spaces."""
    return messages.select(landed_line(messages[body_col]).alias("value"))


def land_raw_batch(messages: DataFrame, raw_path: str) -> None:
    """Append the messages' lines to the raw folder as text files (one batch)."""
    landed_lines(messages).write.mode("append").option("maxRecordsPerFile", FILE_LINES).text(raw_path)


def land_raw_stream(
    message_stream: DataFrame, raw_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start landing a message stream: text files per trigger, nothing when no message came."""
    writer = (
        landed_lines(message_stream)
        .writeStream.format("text")
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", FILE_LINES)
        .outputMode("append")
    )
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start(raw_path)


def read_raw_lines(spark: SparkSession, raw_path: str) -> DataFrame:
    """Every line of the raw zone as it was landed, nested folders included."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(raw_path).where("length > 0")
    text = F.regexp_replace(F.col("content").cast("string"), "\n\\z", "")
    return files.select(F.explode(F.split(text, "\n")).alias("value"))


def read_landed_readings(spark: SparkSession, raw_path: str) -> DataFrame:
    """Readings of the raw zone with the declared ten-field schema, one row per line.

    Lines are decoded like message bodies; a line that is not one JSON object gives a row
    with all ten fields NULL (permissive reading), and nothing is dropped.
    """
    return decode_lines(read_raw_lines(spark, raw_path))
