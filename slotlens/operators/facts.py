"""Operators over the stored slot fact table.

The fact table keeps one row per insert with text measures (``slot_metrics``
layout).  These operators type it, cut the trailing report window, and collapse
re-fetched keys to their newest row.  All are single-pass DataFrame plans:
typing is a projection, the window is a pushed-down filter, and the collapse
is one hash aggregate on ``(ds, pid)`` with map-side partial aggregation, so a
hot key is folded before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.functions import parsing as P
from slotlens.functions.media import MediaRules

MEASURES = ("request_pv", "active_ratio", "effect_pv", "click_cnt", "est_revenue")
TEXT_COLUMNS = ("adzone_name",) + MEASURES

REPAIRED_SCHEMA = (
    "ds string, pid string, day date, " + ", ".join(f"{c} string" for c in TEXT_COLUMNS)
    + ", first_id bigint, last_id bigint, first_seen timestamp, last_seen timestamp, versions bigint"
)

DEFAULT_AS_OF = dt.date(2025, 5, 1)
DEFAULT_DAYS = 30


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def with_day(facts: DataFrame) -> DataFrame:
    """Add ``day``, the parsed slot day (null when ``ds`` is malformed)."""
    return facts.withColumn("day", P.slot_day("ds"))


def valid_days(facts: DataFrame) -> DataFrame:
    """Rows whose ``ds`` is a real ``yyyyMMdd`` date, with ``day`` added."""
    return with_day(facts).filter(F.col("day").isNotNull())


def window_start(as_of, days: int = DEFAULT_DAYS) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=days)


def trailing_window(facts: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Rows whose slot day is on or after ``as_of - days``; no upper bound.

    Valid ``ds`` texts are eight digits, so their text order is their date
    order.  The text bound is added only so that Parquet row groups outside the
    window are skipped by the scan; the parsed-date test decides.
    """
    start = window_start(as_of, days)
    return (
        facts.filter(F.col("ds") >= F.lit(start.strftime("%Y%m%d")))
        .withColumn("day", P.slot_day("ds"))
        .filter(F.col("day") >= F.lit(start))
    )


def typed_columns(rules: MediaRules) -> list[Column]:
    return [
        rules.media("adzone_name").alias("media"),
        P.count_value("request_pv").alias("requests"),
        P.percent_value("active_ratio").alias("rate"),
        P.count_value("effect_pv").alias("impressions"),
        P.count_value("click_cnt").alias("clicks"),
        P.revenue_value("est_revenue").alias("revenue"),
    ]


def typed_facts(facts: DataFrame, rules: MediaRules) -> DataFrame:
    """Every stored row with parsed measures and its media partner."""
    return facts.select(
        "id",
        "ds",
        P.slot_day("ds").alias("day"),
        "pid",
        "adzone_name",
        *typed_columns(rules),
        P.epoch_instant("create_time").alias("created_at"),
    )


def collapse_latest(facts: DataFrame, keys=("ds", "pid"), order: str = "id") -> DataFrame:
    """One row per key: name and measures of the row with the largest ``order``.

    A newer null replaces an older value, because the whole struct of texts is
    taken from the newest row.  ``facts`` must carry ``create_time``.
    """
    newest = F.max_by(F.struct(*[F.col(c) for c in TEXT_COLUMNS]), F.col(order))
    return facts.groupBy(*keys).agg(
        newest.alias("_v"),
        F.min(order).alias("first_id"),
        F.max(order).alias("last_id"),
        F.min_by("create_time", order).alias("_first_ct"),
        F.max_by("create_time", order).alias("_last_ct"),
        F.count(F.lit(1)).alias("versions"),
    )


def fact_repair(facts: DataFrame) -> DataFrame:
    """Collapse an append-mode slot table to one row per exact ``(ds, pid)``.

    Rows with a malformed ``ds`` are left out (see :func:`invalid_ds_rows`).
    """
    merged = collapse_latest(valid_days(facts).drop("day"))
    return merged.select(
        "ds",
        "pid",
        P.slot_day("ds").alias("day"),
        *[F.col("_v")[c].alias(c) for c in TEXT_COLUMNS],
        "first_id",
        "last_id",
        P.epoch_instant("_first_ct").alias("first_seen"),
        P.epoch_instant("_last_ct").alias("last_seen"),
        "versions",
    )


def invalid_ds_rows(facts: DataFrame) -> DataFrame:
    """Stored rows whose ``ds`` is not a real ``yyyyMMdd`` date."""
    return with_day(facts).filter(F.col("day").isNull()).drop("day")


def repaired_as_stored(facts: DataFrame) -> DataFrame:
    """fact_repair's rows in the stored layout (``id`` is the newest row's)."""
    return fact_repair(facts).select(
        F.col("last_id").alias("id"),
        "ds",
        "pid",
        *TEXT_COLUMNS,
        F.unix_timestamp("last_seen").alias("create_time"),
    )
