"""Version folders: every run writes a new one, and readers take the newest that is finished."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def new_version() -> str:
    """A version folder name that sorts by creation time and never repeats."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def latest_version(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> str | None:
    """The newest finished version folder under ``root``, or None.

    A version is finished once it holds ``marker``, the file written last:
    Spark's own for a table.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())
    for name in reversed(names):
        if not name.startswith(("_", ".")) and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}/{marker}")):
            return f"{root.rstrip('/')}/{name}"
    return None
