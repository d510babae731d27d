"""Ingest queries: response triage, items, validation and the fact-table merge.

The functions here are pure: they return the DataFrame a job would write.
:mod:`slotlens.plans.jobs` runs them and writes the fact table, the
quarantine and the run log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens.functions.media import MediaRules
from slotlens.operators import facts as FX
from slotlens.operators import merge as M
from slotlens.operators import subtotals as ST
from slotlens.sources import responses as RS
from slotlens.sources import tables


def response_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome label and item count of each distinct landed response."""
    return RS.response_outcomes(tables.api_responses(spark, folder))


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return RS.flatten_items(tables.api_responses(spark, folder))


def flatten_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item of every response that carries items."""
    return _items(spark, folder).select(*RS.FLAT_COLUMNS)


def valid_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items that pass validation, ratio rendered as percent text."""
    return RS.valid_items(_items(spark, folder))


def rejected_items(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: items failing validation with their first reason."""
    return RS.rejected_items(_items(spark, folder))


def daily_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table after folding every valid landed item into the stored rows.

    Replayed copies of a response carry identical item versions, which the
    merge folds like any repeated version, so the items are not deduplicated
    first and no extra shuffle is spent on them.
    """
    facts = tables.slot_metrics(spark, folder)
    items = RS.flatten_items(tables.api_responses(spark, folder), distinct=False)
    return M.upsert(facts, RS.valid_items(items)).select(*M.FACT_COLUMNS)


def append_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows followed by every valid item appended as a new row."""
    facts = tables.slot_metrics(spark, folder)
    return M.append(facts, RS.valid_items(_items(spark, folder)))


def item_request_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose own slot or day differs from the request that returned them."""
    items = _items(spark, folder)
    day_differs = F.coalesce(F.col("ds") != F.replace("request_date", F.lit("-"), F.lit("")), F.lit(True))
    pid_differs = F.coalesce(F.col("pid") != F.col("request_pid"), F.lit(True))
    kind = (
        F.when(day_differs & pid_differs, F.lit("both"))
        .when(pid_differs, F.lit("pid"))
        .when(day_differs, F.lit("ds"))
    )
    return items.withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        "resp_seq",
        "item_pos",
        "request_pid",
        F.col("pid").alias("item_pid"),
        "request_date",
        F.col("ds").alias("item_ds"),
        "kind",
    )


def ingested_media_subtotals(spark: SparkSession, folder: str, as_of=FX.DEFAULT_AS_OF) -> DataFrame:
    """Per-day, per-media subtotals over the fact table after every landed item is merged.

    The batch form of what the streaming report refresh keeps current.
    """
    merged = daily_ingest(spark, folder)
    rules = MediaRules.from_table(tables.media_rules(spark, folder))
    layout = merged.select(
        F.lit(0).cast("bigint").alias("id"), "ds", "pid", *FX.TEXT_COLUMNS, F.lit(0).cast("bigint").alias("create_time")
    )
    return ST.media_subtotals(layout, rules, as_of)


def restatement_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Landed items that change the values of the key version directly before them.

    The batch form of the streaming restatement alerts.
    """
    from slotlens.streaming.ingest import restatement_alerts as alerts

    items = RS.valid_items(RS.flatten_items(tables.api_responses(spark, folder)))
    versions = M.stored_versions(tables.slot_metrics(spark, folder)).unionByName(M.incoming_versions(items))
    return alerts(versions)
