"""Positions of rows inside groups without sending a whole group to one task.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sorts each group in
a single task, so one hot group (a shared default slot, say) becomes a
straggler.  Here the ordering column is cut into fixed-width ranges: one small
aggregate counts rows per ``(group, range)``, a window over those counts gives
each range its offset, and the row number is taken inside ``(group, range)``
only.  No task ever holds more rows than one range of one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SPAN = 1 << 20


def ordinal_within(df: DataFrame, group_cols, order_col: str, name: str = "ordinal",
                   span: int = DEFAULT_SPAN) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group by ``order_col``.

    ``order_col`` must be an integral column unique within a group.
    """
    group_cols = list(group_cols)
    bucket = F.floor(F.col(order_col) / F.lit(span)).alias("_range")
    ranged = df.withColumn("_range", bucket)
    counts = ranged.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *group_cols, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy(*group_cols, "_range").orderBy(order_col)
    ranked = ranged.withColumn("_r", F.row_number().over(inside))
    return (
        ranked.join(offsets, on=[*group_cols, "_range"], how="inner")
        .withColumn(name, (F.col("_offset") + F.col("_r")).cast("bigint"))
        .drop("_range", "_offset", "_r")
    )


def neighbour_value(df: DataFrame, group_cols, order_col: str, cols, direction: str = "previous",
                    prefix: str | None = None, span: int = DEFAULT_SPAN, range_by: Column | None = None) -> DataFrame:
    """Add the previous (or next) row's ``cols`` within each group by ``order_col``.

    Adds ``<prefix><col>`` for each column and ``<prefix>exists``, which tells
    a missing neighbour from a neighbour whose value is null.  Rows are cut
    into ranges of ``order_col`` as in :func:`ordinal_within`; a row at the
    edge of its range takes the neighbour from the adjacent non-empty range,
    found with a window over the per-range summary only.  An order that is not
    one integral column needs ``range_by``, a value that never decreases along it.
    """
    group_cols, cols = list(group_cols), list(cols)
    prev = direction == "previous"
    prefix = prefix if prefix is not None else ("prev_" if prev else "next_")
    cut = F.floor(F.col(order_col) / F.lit(span)) if range_by is None else range_by
    ranged = df.withColumn("_range", cut)
    order = F.col(order_col) if prev else F.col(order_col).desc()
    inside = Window.partitionBy(*group_cols, "_range").orderBy(order)
    shift = F.lag if prev else F.lead
    local = ranged.select(
        "*",
        *[F.lag(c).over(inside).alias(f"_n_{c}") for c in cols],
        F.row_number().over(inside).alias("_edge"),
    )
    pick = F.max_by if prev else F.min_by
    summary = ranged.groupBy(*group_cols, "_range").agg(
        pick(F.struct(*[F.col(c) for c in cols]), order_col).alias("_end")
    )
    across = Window.partitionBy(*group_cols).orderBy("_range")
    carried = summary.select(*group_cols, "_range", shift("_end").over(across).alias("_carry"))
    joined = local.join(carried, [*group_cols, "_range"])
    at_edge = F.col("_edge") == 1
    return joined.select(
        *df.columns,
        *[
            F.when(at_edge, F.col("_carry")[c]).otherwise(F.col(f"_n_{c}")).alias(f"{prefix}{c}")
            for c in cols
        ],
        (~at_edge | F.col("_carry").isNotNull()).alias(f"{prefix}exists"),
    )


def running_total(df: DataFrame, group_cols, order_col: str, value_col: str, name: str,
                  span: int = DEFAULT_SPAN) -> DataFrame:
    """Add ``name``: the sum of ``value_col`` over the group's rows up to this one."""
    group_cols = list(group_cols)
    ranged = df.withColumn("_range", F.floor(F.col(order_col) / F.lit(span)))
    totals = ranged.groupBy(*group_cols, "_range").agg(F.sum(value_col).alias("_t"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(*group_cols, "_range", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_o"))
    inside = Window.partitionBy(*group_cols, "_range").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumn("_s", F.sum(value_col).over(inside))
    return local.join(offsets, [*group_cols, "_range"]).withColumn(
        name, F.col("_o") + F.col("_s")
    ).drop("_range", "_o", "_s")


def carry_forward(df: DataFrame, group_cols, range_col: str, order_cols, value_col: str, name: str,
                  span: int = DEFAULT_SPAN) -> DataFrame:
    """Add ``name``: the last non-null ``value_col`` of the group up to this row.

    Rows are ordered by ``order_cols`` inside each group; ``range_col`` must be
    an integral column that never decreases along that order (an event time
    in microseconds, say) and is cut into ranges of ``span``.  Each range
    carries its last non-null value into the ranges after it through a window
    over the per-range summary only.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    ranged = df.withColumn("_range", F.floor(F.col(range_col) / F.lit(span)))
    inside = Window.partitionBy(*group_cols, "_range").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumn("_local", F.last(value_col, ignorenulls=True).over(inside))
    # One summary row per range, also for ranges without a value: max_by skips
    # rows whose ordering is null, so such a range summarises to null.
    has_value = F.col(value_col).isNotNull()
    order_struct = F.when(has_value, F.struct(*[F.col(c) for c in order_cols]))
    summary = ranged.groupBy(*group_cols, "_range").agg(F.max_by(value_col, order_struct).alias("_last"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry_all = summary.select(
        *group_cols, "_range", F.last("_last", ignorenulls=True).over(before).alias("_carry")
    )
    return (
        local.join(carry_all, [*group_cols, "_range"], "left")
        .withColumn(name, F.coalesce(F.col("_local"), F.col("_carry")))
        .drop("_range", "_local", "_carry")
    )


def ordinal_by(df: DataFrame, group_cols, range_col: str, order_cols, name: str,
               span: int = DEFAULT_SPAN) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group by ``order_cols``.

    Like :func:`ordinal_within`, with ranges cut on ``range_col`` (integral,
    never decreasing along the order) and rows sorted by ``order_cols``.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    ranged = df.withColumn("_range", F.floor(F.col(range_col) / F.lit(span)))
    counts = ranged.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*group_cols, "_range").orderBy(*order_cols)
    return (
        ranged.withColumn("_r", F.row_number().over(inside))
        .join(offsets, [*group_cols, "_range"])
        .withColumn(name, (F.col("_offset") + F.col("_r")).cast("bigint"))
        .drop("_range", "_offset", "_r")
    )
