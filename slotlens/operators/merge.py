"""Keyed merge of stored rows and incoming items into the day-keyed fact table.

Every version of a key carries an arrival-order struct
``(source, first, second)``: stored rows are ``(0, id, 0)`` and incoming items
``(1, resp_seq, item_pos)``.  The newest version of a ``(ds, pid)`` key wins
whole, nulls included.  Because the order is data, not batch order, the merge
is idempotent and gives the same table however the input is split or replayed.

The merge is one aggregate on ``(ds, pid)``.  ``max_by``/``min_by`` are
partial aggregates, so re-fetches of a hot key are folded on the map side
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.functions import parsing as P
from slotlens.operators.facts import TEXT_COLUMNS
from slotlens.operators.ordering import ordinal_by

FACT_COLUMNS = (
    "ds", "pid", "day", *TEXT_COLUMNS, "first_seen", "last_seen",
)

_TEXTS = ", ".join(f"{c} string" for c in TEXT_COLUMNS)
FACT_SCHEMA = f"ds string, pid string, day date, {_TEXTS}, first_seen timestamp, last_seen timestamp"
APPENDED_SCHEMA = f"id bigint, ds string, pid string, {_TEXTS}, create_time bigint, resp_seq bigint, item_pos int"

STORED = 0
INCOMING = 1


def stored_versions(facts: DataFrame) -> DataFrame:
    """Stored slot rows as versions, ordered by id."""
    return facts.select(
        "ds",
        "pid",
        *TEXT_COLUMNS,
        P.epoch_instant("create_time").alias("seen_at"),
        F.struct(
            F.lit(STORED).alias("source"), F.col("id").alias("first"), F.lit(0).cast("bigint").alias("second")
        ).alias("arrival"),
    )


def incoming_arrival() -> Column:
    """Where a landed item stands in the order of all versions."""
    return F.struct(
        F.lit(INCOMING).alias("source"),
        F.col("resp_seq").alias("first"),
        F.col("item_pos").cast("bigint").alias("second"),
    )


def incoming_versions(items: DataFrame) -> DataFrame:
    """Valid items as versions, ordered by response sequence and item position."""
    return items.select(
        "ds",
        "pid",
        *TEXT_COLUMNS,
        F.col("fetched_at").alias("seen_at"),
        incoming_arrival().alias("arrival"),
    )


def slot_hash() -> Column:
    """A number to group by before ``(ds, pid)``: rows sort much faster by it than by texts that begin alike."""
    return F.xxhash64("ds", "pid")


def merge_versions(versions: DataFrame) -> DataFrame:
    """One row per exact ``(ds, pid)`` with a real day; newest version wins."""
    valid = versions.withColumn("day", P.slot_day("ds")).filter(F.col("day").isNotNull())
    newest = F.max_by(F.struct(*[F.col(c) for c in TEXT_COLUMNS], F.col("seen_at")), F.col("arrival"))
    merged = valid.groupBy(slot_hash().alias("_slot"), "ds", "pid", "day").agg(
        newest.alias("_v"),
        F.min_by("seen_at", "arrival").alias("first_seen"),
    )
    return merged.select(
        "ds", "pid", "day", *[F.col("_v")[c].alias(c) for c in TEXT_COLUMNS],
        "first_seen", F.col("_v")["seen_at"].alias("last_seen"),
    )


def upsert(facts: DataFrame, items: DataFrame) -> DataFrame:
    """Stored rows and valid items merged on ``(ds, pid)``."""
    return merge_versions(stored_versions(facts).unionByName(incoming_versions(items)))


# Responses numbered together by one task when appended items get their ids.
APPEND_SPAN = 1 << 14


def append(facts: DataFrame, items: DataFrame) -> DataFrame:
    """The literal append: every stored row, then every valid item as a new row.

    New ids continue after the largest stored id in arrival order.  Items are
    numbered inside ranges of responses, never in one global sort.
    ``create_time`` is the fetch time in whole seconds.
    """
    base = facts.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    numbered = ordinal_by(items, [], "resp_seq", ["resp_seq", "item_pos"], "_n", span=APPEND_SPAN)
    new_rows = numbered.select(
        (F.lit(base) + F.col("_n")).cast("bigint").alias("id"),
        "ds", "pid", *TEXT_COLUMNS,
        F.unix_seconds("fetched_at").alias("create_time"),
        "resp_seq",
        F.col("item_pos").cast("int").alias("item_pos"),
    )
    old_rows = facts.select(
        "id", "ds", "pid", *TEXT_COLUMNS, "create_time",
        F.lit(None).cast("bigint").alias("resp_seq"), F.lit(None).cast("int").alias("item_pos"),
    )
    return old_rows.unionByName(new_rows)
