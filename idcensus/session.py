"""Session helpers: the shared working folder named by the cluster."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    A session in local mode that names none gets a temporary folder, as driver and
    executors are one process there. On a cluster every executor must see what is
    written, so a missing setting raises.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^-]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="idcensus-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors")
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/idcensus/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the shared root when unset.

    ``DataFrame.checkpoint`` writes to the context's directory, which is not
    always filled from the configuration.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    spark.sparkContext.setCheckpointDir(f"{root}/idcensus-checkpoints")
    return spark.sparkContext.getCheckpointDir()
