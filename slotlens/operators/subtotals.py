"""Per-day, per-media subtotals of the slot fact table.

One hash aggregate on ``(day, media)``: every measure is an associative sum or
count, so Spark aggregates partially on the map side and shuffles at most one
row per group and task.  The mean rate is computed from an exact decimal sum
and a count with integer half-up rounding, so the result does not depend on
partitioning or on floating-point error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.functions import parsing as P
from slotlens.functions.media import MediaRules
from slotlens.operators import facts as FX

SUBTOTAL_COLUMNS = ("day", "media", "rows", "requests", "rate", "impressions", "clicks", "revenue")


def summed_revenue(text_col: str = "est_revenue") -> Column:
    """Exact sum of revenue numbers; 0 if none."""
    return F.coalesce(F.sum(P.revenue_value(text_col)), F.lit(0).cast(P.REVENUE_TYPE)).cast(
        P.REVENUE_TYPE
    )


# Summed measures: partial column, stored text and how it is read.  Each sum has a
# second column, ``<name>_rest``, for what its values hold after the sixth decimal.
SUMMED = (
    ("_requests", "request_pv", P.number_parts),
    ("_rate_sum", "active_ratio", P.percent_parts),
    ("_impressions", "effect_pv", P.number_parts),
    ("_clicks", "click_cnt", P.number_parts),
    ("_revenue", "est_revenue", P.number_parts),
)

SUM_COLUMNS = ("rows", "_rate_n", *(f"{name}{part}" for name, _, _ in SUMMED for part in ("", "_rest")))
PARTIAL_COLUMNS = (*SUM_COLUMNS, "first_id")


def measure_aggregates() -> list[Column]:
    """Additive partial measures: counts, exact decimal sums and ``min(id)``.

    They can be aggregated again with :func:`merge_partials` (for example per
    id range first, then per group) and are turned into the reported measures
    by :func:`finish`, which truncates and rounds only after the last sum.
    """
    sums = []
    for name, text, parts in SUMMED:
        head, rest = parts(text)
        sums += [F.sum(head).alias(name), F.sum(rest).alias(f"{name}_rest")]
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count(P.percent_value("active_ratio")).alias("_rate_n"),
        *sums,
        F.min("id").alias("first_id"),
    ]


def merge_partials() -> list[Column]:
    """Aggregate partial measures again, at a coarser grouping."""
    return [*[F.sum(c).alias(c) for c in SUM_COLUMNS], F.min("first_id").alias("first_id")]


def _rest(name: str) -> Column:
    return F.coalesce(F.col(f"{name}_rest"), F.lit(0).cast("decimal(28,18)"))


def mean_rate() -> Column:
    """Half-up two-decimal mean of the percents.

    Percents are never negative, so ``(200 * sum + n) div (2 * n)`` is the
    mean in hundredths rounded half up; integral division keeps it exact.  The
    rest of the sum is too small to add more than one.
    """
    doubled = F.expr("_rate_sum * 200 + _rate_n")
    span = F.expr("cast(_rate_n * 2 as decimal(20,0))")
    whole = F.expr("(_rate_sum * 200 + _rate_n) div (_rate_n * 2)")
    left = (doubled % span).cast("decimal(26,6)") + (_rest("_rate_sum") * 200).cast("decimal(30,18)")
    hundredths = whole + F.when(left >= span, 1).otherwise(0)
    return F.when(F.col("_rate_n") > 0, (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)"))


def truncated_sum(name: str) -> Column:
    """A summed count without its fraction; null beyond 64 bits."""
    total = F.coalesce(F.col(name), F.lit(0).cast(P.EXACT_TYPE))
    fraction = (total % 1).cast("decimal(6,6)") + _rest(name)
    carried = fraction.cast("bigint")
    whole = total.try_cast("bigint") + carried
    left = fraction - carried
    # Truncation goes toward zero, also where whole part and fraction differ in sign.
    return whole + F.when((whole > 0) & (left < 0), -1).when((whole < 0) & (left > 0), 1).otherwise(0)


def finish(grouped: DataFrame, keep_first_id: bool = False) -> DataFrame:
    """Reported measures from partial measures; keys and other columns kept in front."""
    revenue = F.coalesce(F.col("_revenue"), F.lit(0).cast(P.REVENUE_TYPE)) + _rest("_revenue").cast("decimal(20,6)")
    cols = [
        *[c for c in grouped.columns if c not in PARTIAL_COLUMNS],
        F.col("rows").cast("bigint").alias("rows"),
        truncated_sum("_requests").alias("requests"),
        mean_rate().alias("rate"),
        truncated_sum("_impressions").alias("impressions"),
        truncated_sum("_clicks").alias("clicks"),
        revenue.cast(P.REVENUE_TYPE).alias("revenue"),
    ]
    if keep_first_id:
        cols.append("first_id")
    return grouped.select(*cols)


def subtotals(rows: DataFrame, rules: MediaRules, keys=("day",), keep_first_id=False) -> DataFrame:
    """Group stored-layout rows by ``keys`` and media, with the subtotal measures."""
    grouped = rows.withColumn("media", rules.media("adzone_name")).groupBy(*keys, "media").agg(
        *measure_aggregates()
    )
    return finish(grouped, keep_first_id)


def media_subtotals(facts: DataFrame, rules: MediaRules, as_of=FX.DEFAULT_AS_OF,
                    days: int = FX.DEFAULT_DAYS) -> DataFrame:
    """Subtotals over the trailing window, every stored row counted."""
    return subtotals(FX.trailing_window(facts, as_of, days), rules)


def latest_window_rows(facts: DataFrame, as_of=FX.DEFAULT_AS_OF, days: int = FX.DEFAULT_DAYS) -> DataFrame:
    """The window's rows after collapsing each ``(ds, pid)`` to its newest row."""
    windowed = FX.trailing_window(facts, as_of, days).drop("day")
    return FX.repaired_as_stored(windowed).withColumn("day", P.slot_day("ds"))


def media_subtotals_latest(facts: DataFrame, rules: MediaRules, as_of=FX.DEFAULT_AS_OF,
                           days: int = FX.DEFAULT_DAYS) -> DataFrame:
    """Subtotals over the window with each ``(ds, pid)`` counted once, newest row."""
    return subtotals(latest_window_rows(facts, as_of, days), rules)
