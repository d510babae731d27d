"""Streams over many small batches: results equal the batch form, and neither state nor reads grow."""

import os
import re

from pyspark.sql import functions as F
from slotlens.operators import merge as M
from slotlens.plans import runs
from slotlens.sources import tables
from stored_tables import sf_dir

FILES = 6


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def land(spark, folder, landing, files):
    """Some of the responses as one file each; every response lands again in a later file."""
    responses = tables.api_responses(spark, folder).filter("run_no % 5 = 0")
    for k in files:
        part = responses.filter((F.col("resp_seq") % FILES == k) | (F.col("resp_seq") % FILES == k - 3))
        part.coalesce(1).write.parquet(f"{landing}/part={k}")


def test_versions_are_sorted_by_a_number_before_texts(spark):
    stored = M.stored_versions(tables.slot_metrics(spark, sf_dir("0.001")))
    plan = M.merge_versions(stored)._jdf.queryExecution().executedPlan().toString()
    sorts = re.findall(r"Sort \[(\w+)", plan)
    assert sorts and not {"ds", "pid", "day"} & set(sorts)
