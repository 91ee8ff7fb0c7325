"""Session settings the jobs rely on, and the shared folder they write under."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Day buckets and epoch conversions are defined in UTC; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Jobs that cut lineage or stage output write below this folder. It is read from the session
    (``spark.checkpoint.dir`` or the context's checkpoint directory). Only when the session names
    none (a local run or a test) is a fresh folder created and registered.
    """
    sc = spark.sparkContext
    path = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or sc.getConf().get(CHECKPOINT_DIR_CONF, None)
        or sc.getCheckpointDir()
    )
    if not path:
        path = tempfile.mkdtemp(prefix="blockfold-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job below the shared folder; never reused."""
    base = shared_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
