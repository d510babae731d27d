"""Backfill: re-request missing slot-days until the window is complete.

Each round finds the coverage gaps of the window (listed slots without a
stored row for a day), requests exactly those slot-days through the transport,
lands the answers, and merges their valid items into the fact table.  Rounds
stop when no gap remains or a round fills nothing.  The fact table is checkpointed after each round so the lineage does
not grow with the number of rounds.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.operators import facts as FX
from slotlens.operators import lists as L
from slotlens.operators import merge as M
from slotlens.operators.ordering import ordinal_by
from slotlens.plans import runs as RN
from slotlens.sources import fetch as FE
from slotlens.sources import responses as RS

ROUND_SCHEMA = "round int, requested bigint, filled bigint, remaining bigint"
WINDOW_DAYS = 30
# 64-bit hashes cut into 16,384 ranges.
HASH_SPAN = 1 << 50


def coverage_gaps(lists: DataFrame, facts: DataFrame, as_of=FX.DEFAULT_AS_OF) -> DataFrame:
    """``(account_id, pid, day)`` of listed slots with no stored row that day."""
    as_of = FX.as_date(as_of)
    cutoff = dt.datetime.combine(as_of, dt.time(), tzinfo=dt.timezone.utc) - dt.timedelta(
        hours=RN.SERVICE_UTC_OFFSET_HOURS
    )
    latest = L.latest_list_at(lists, F.lit(cutoff))
    listed = L.listed_pids(lists).join(latest.select("list_id"), "list_id", "left_semi").select(
        "account_id", "pid"
    ).distinct()
    first, last = as_of - dt.timedelta(days=WINDOW_DAYS), as_of - dt.timedelta(days=1)
    wanted = listed.select("account_id", "pid", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    stored = (
        facts.filter(F.col("ds").between(first.strftime("%Y%m%d"), last.strftime("%Y%m%d")))
        .select("pid", "ds")
        .distinct()
    )
    return wanted.withColumn("ds", F.date_format("day", "yyyyMMdd")).join(
        stored, ["pid", "ds"], "left_anti"
    ).select("account_id", "pid", "day")


def gap_requests(gaps: DataFrame, run_no: int, as_of) -> DataFrame:
    """One request per missing slot-day, positioned by slot and day offset.

    Distinct slots are numbered by hash range, so no task sorts them all.
    """
    as_of = FX.as_date(as_of)
    slots = gaps.select("pid").distinct()
    numbered = ordinal_by(slots.withColumn("_hash", F.xxhash64("pid")), [], "_hash", ["_hash", "pid"], "_slot",
                          span=HASH_SPAN).drop("_hash")
    day_text = F.date_format("day", "yyyy-MM-dd")
    return (
        gaps.select("pid", "day").distinct().join(numbered, "pid")
        .select(
            F.lit(run_no).cast("bigint").alias("run_no"),
            ((F.col("_slot") - 1) * F.lit(WINDOW_DAYS + 1) + F.datediff(F.lit(as_of), F.col("day"))).cast("bigint")
            .alias("request_pos"),
            "pid",
            day_text.alias("request_date"),
            RN.payload(day_text, F.col("pid")).alias("payload"),
        )
    )


def backfill_until_complete(lists: DataFrame, facts: DataFrame, transport, land_root: str,
                            as_of=FX.DEFAULT_AS_OF, first_run_no: int = 1 << 30,
                            parallelism: int = 8, prepare=None) -> tuple[DataFrame, DataFrame]:
    """Run backfill rounds; return the per-round summary and the final facts.

    ``facts`` is in stored layout.  ``prepare``, when given, maps the request
    frame before it is sent (to attach columns a transport needs).
    """
    spark = facts.sparkSession
    current = facts
    summary = []
    for round_no in itertools.count(1):
        gaps = coverage_gaps(lists, current, as_of).persist()
        before = gaps.count()
        if before == 0:
            gaps.unpersist()
            break
        requests = gap_requests(gaps, first_run_no + round_no, as_of)
        if prepare is not None:
            requests = prepare(requests)
        landed = FE.land(
            FE.fetch_responses(requests, transport, parallelism, FE.REQUEST_SLOTS), f"{land_root.rstrip('/')}/round={round_no}"
        )
        items = RS.valid_items(RS.flatten_items(landed))
        merged = M.upsert(current, items)
        current = merged.select(
            F.unix_micros("first_seen").alias("id"), "ds", "pid", *FX.TEXT_COLUMNS,
            F.unix_seconds("last_seen").alias("create_time"),
        ).checkpoint()
        after = coverage_gaps(lists, current, as_of).count()
        gaps.unpersist()
        summary.append((round_no, before, before - after, after))
        if after == before:
            break
    return spark.createDataFrame(summary, ROUND_SCHEMA), current
