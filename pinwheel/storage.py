"""Where jobs keep what they write: run folders under the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder), and the SparkContext is
    pointed at it so that ``DataFrame.checkpoint`` writes there too. Only a local-mode session with neither set
    gets a fresh folder of its own, since a machine-local folder is not visible to a cluster's executors; a cluster
    session without the setting is an error.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session has no SparkContext; the setting is all there is.
        if configured:
            return configured.rstrip("/")
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach") from None
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pinwheel-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
