"""Where jobs that write tables put their output when no path is given.

The location comes from the session: the checkpoint directory the cluster
configures (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``),
which is shared storage every executor can reach.  Only a local-mode
session without one gets a fresh temporary folder; on a cluster the job
refuses to guess, since a machine-local folder would be invisible to other
executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="accesslens-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/accesslens/{name}-{uuid.uuid4().hex}"
