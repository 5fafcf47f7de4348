"""Session helpers: UTC time, and the shared folder for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All window bounds and text times of the monitor are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder.  On a cluster that would scatter
    tables over the executors' own disks, so there it is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="vitalwatch-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named path under the shared checkpoint root; nothing is created yet."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(frame, purpose: str = "stage"):
    """Write ``frame`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage on reliable storage (a lost executor does not recompute it) and,
    unlike ``Dataset.checkpoint``, computes the frame only once.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, purpose) + "/data"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
