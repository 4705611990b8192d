"""Session-level helpers: where jobs may write intermediate and output tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach. Only when the session leaves it unset (local
    runs, tests) does this create a private folder and register it as the
    context's checkpoint folder, so that later calls and
    ``DataFrame.checkpoint`` agree.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fieldwork-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/fieldwork/{job}/{uuid.uuid4().hex}"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet below ``root``."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a (small, aggregated) result so that writing it and then
    returning it to the caller does not run its whole plan twice."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
