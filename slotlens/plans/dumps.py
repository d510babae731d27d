"""Queries over the text dump of an older slot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.operators import facts as FX
from slotlens.sources import dump as D
from slotlens.sources import tables


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "sql_dump")


def dump_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The metric rows held in the dump's INSERT lines."""
    return D.dump_rows(_lines(spark, folder))


def dump_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """INSERT lines that cannot be read as one complete row."""
    return D.dump_rejects(_lines(spark, folder))


def dump_import(spark: SparkSession, folder: str) -> DataFrame:
    """The dump's rows as a day-keyed fact table, newest dump row per key."""
    return D.dump_import(_lines(spark, folder))


def dump_vs_store_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Keys on one side only, and keys whose texts differ, dump against store."""
    dump = D.dump_as_stored(_lines(spark, folder))
    store = FX.fact_repair(tables.slot_metrics(spark, folder)).select("ds", "pid", *FX.TEXT_COLUMNS)
    d = dump.select("ds", "pid", F.struct(*FX.TEXT_COLUMNS).alias("d"))
    s = store.select("ds", "pid", F.struct(*FX.TEXT_COLUMNS).alias("s"))
    both = d.join(s, ["ds", "pid"], "full_outer")
    same = None
    for c in FX.TEXT_COLUMNS:
        eq = F.col("d")[c].eqNullSafe(F.col("s")[c])
        same = eq if same is None else same & eq
    status = (
        F.when(F.col("s").isNull(), F.lit("dump_only"))
        .when(F.col("d").isNull(), F.lit("store_only"))
        .when(~same, F.lit("differs"))
    )
    return both.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "ds", "pid", "status",
        F.col("d.est_revenue").alias("dump_revenue"),
        F.col("s.est_revenue").alias("store_revenue"),
    )
