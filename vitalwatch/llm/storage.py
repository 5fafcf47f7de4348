"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vitalwatch.session import checkpoint_root

#: Tables written by this process and not deleted yet: folder name and path.
WRITTEN: dict[str, str] = {}


def use_small_batches(spark: SparkSession, rows: int = 2_000) -> None:
    """Have Spark send ``rows`` rows at a time to Python: whole texts are large, and each core holds a few batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new path for ``purpose`` under ``spark.checkpoint.dir``; nothing is created yet.

    Where the session names no such folder, a local session gets a temporary one; on a cluster that is a
    ValueError, because a machine's own folder would lose rows.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written once as Parquet to the shared folder and read back: lost executors lose none of it."""
    path = shared_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    WRITTEN[path.rsplit("/", 1)[1]] = path
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def discard(*frames: DataFrame) -> None:
    """Delete tables that ``written`` made in this process, once nothing that is still to be computed reads them.

    Any other table stays.
    """
    for frame in frames:
        context = frame.sparkSession.sparkContext
        for name in {file.rsplit("/", 2)[-2] for file in frame.inputFiles()} & WRITTEN.keys():
            path = context._jvm.org.apache.hadoop.fs.Path(WRITTEN.pop(name))
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
