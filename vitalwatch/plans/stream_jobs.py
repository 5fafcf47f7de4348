"""Streaming jobs over the message table, read as a file stream of its Parquet file.

Each job runs its stream with ``availableNow`` until the input is consumed, then returns
what the sink holds.  Sinks are checkpointed: a restart neither loses nor repeats a batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.session import new_work_dir, use_utc
from vitalwatch.sources import landing, messages

MESSAGE_SCHEMA = "message_id string, sent_at timestamp, received_at timestamp, receive_count int, body string"


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message table as a stream (the file source admits its Parquet file)."""
    use_utc(spark)
    # A glob that matches only this table's file: the file source streams folders or globs.
    return spark.readStream.schema(MESSAGE_SCHEMA).parquet(os.path.join(data_dir, "vital_messages.parque[t]"))


def land_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every delivery's body as JSON Lines text with the streaming file sink; read back."""
    work = new_work_dir(spark, "land-raw")
    raw = os.path.join(work, "raw")
    query = landing.land_raw_stream(
        message_stream(spark, data_dir), raw, os.path.join(work, "checkpoint"), {"availableNow": True}
    )
    query.awaitTermination()
    return landing.read_raw_lines(spark, raw)


def write_decoded_batch(batch: DataFrame, batch_id: int, decoded_path: str, quarantine_path: str) -> None:
    """Decode one micro-batch of messages; readings and rejects go to their own sinks.

    Both writes replace the batch's own partition, so a replayed batch never duplicates.
    """
    judged = messages.judged_messages(batch).persist()
    try:
        decoded, rejected = messages.parted(judged)
        for frame, path in ((decoded, decoded_path), (rejected, quarantine_path)):
            (
                frame.withColumn("batch_id", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(path)
            )
    finally:
        judged.unpersist()


DECODED_SCHEMA = (
    "message_id string, received_at timestamp, patient_id string, age_group string, heart_rate double, "
    "bp_systolic double, bp_diastolic double, glucose double, spo2 double, timestamp string, "
    "device_id string, anomaly_type string, batch_id bigint"
)


def stream_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the message stream; rejects go to a quarantine sink.  Returns the readings."""
    work = new_work_dir(spark, "decode-stream")
    decoded_path, quarantine_path = os.path.join(work, "decoded"), os.path.join(work, "quarantine")
    query = (
        message_stream(spark, data_dir)
        .writeStream.option("checkpointLocation", os.path.join(work, "checkpoint"))
        .foreachBatch(lambda b, i: write_decoded_batch(b, i, decoded_path, quarantine_path))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(DECODED_SCHEMA).parquet(decoded_path).drop("batch_id")
