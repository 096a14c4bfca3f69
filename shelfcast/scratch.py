"""Materialise intermediate results in the cluster's shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it if needed. MLlib also uses it to truncate lineage.

    If none is configured, local mode falls back to a temporary directory; other modes raise ``RuntimeError``.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfcast-"))
    return configured_dir or sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's checkpoint subdirectory."""
    return f"{get_checkpoint_dir(spark)}/shelfcast-{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet and read it back.

    This truncates the lineage, enables column pruning in later scans, and gives the planner
    actual size statistics for choosing broadcast joins.
    """
    spark = df.sparkSession
    staging_dir = new_folder(spark, "stage")
    df.write.parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(staging_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory. Unlike ``stage``, this preserves partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
