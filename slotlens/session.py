"""Session settings and the shared work folder.

Jobs that write intermediate tables or stream checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder must be on
shared storage so that a lost executor's work can be recomputed elsewhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, and adaptive execution with
# partition coalescing and skew-join splitting.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where it is unset, a single-machine session gets a temporary folder; on a
    cluster that is an error, since executors could not read each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="slotlens-work-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared work folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
