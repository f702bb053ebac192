"""Session helpers: where jobs write their tables.

Every job writes its outputs under the shared folder the cluster names in
``spark.checkpoint.dir``.  The setting is read from the session; only a
local-mode session without one gets a fresh temporary folder, so a job never
writes to a machine-local path on a real cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Falls back to a new temporary folder only for a ``local`` master with no
    folder configured; any other session must configure one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs"
        )
    root = tempfile.mkdtemp(prefix="mercato-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/mercato-runs/{job}/{uuid.uuid4().hex}"
