"""The trailing-window detail report, its summary and column widths.

The detail report lists the window's stored rows grouped by day and media
partner, days and partners in first-seen arrival order, with a subtotal row
after each group and a blank separator row after each day.  The summary is the
subtotal rows alone.

Plan shape: the window rows are classified and aggregated once into the group
table ``(day, media)``, which holds at most days x partners rows.  Group and
day positions, and each group's first report line, are windows over that small
table.  Detail rows get their line inside the group from
:func:`slotlens.operators.ordering.ordinal_within`, so no task sorts a whole
group, and they meet the group table in a join that adaptive execution turns
into a broadcast once it has measured the group table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotlens.functions import parsing as P
from slotlens.functions.media import MediaRules
from slotlens.operators import facts as FX
from slotlens.operators import subtotals as ST
from slotlens.operators.ordering import DEFAULT_SPAN, ordinal_within

# Sentinel slot id printed on subtotal rows.
SUBTOTAL_PID = "统计总数"

REPORT_TEXT_COLUMNS = (
    "report_date",
    "pid",
    "adzone_name",
    "request_pv",
    "active_ratio",
    "effect_pv",
    "click_cnt",
    "est_revenue",
)

# Header labels of the eight report columns, in column order.
REPORT_LABELS = (
    "日期",
    "广告位",
    "广告位名称",
    "tanx有效请求",
    "东风手淘换端率-同步点击",
    "TANX曝光数",
    "TANX点击数",
    "TANX预估收益",
)

# Minimum display width of the eight report columns, in column order.
WIDTH_FLOORS = (12, 25, 30, 15, 25, 15, 15, 15)
MAX_WIDTH = 50

DETAIL_COLUMNS = ("row_no", "row_kind") + REPORT_TEXT_COLUMNS
SUMMARY_COLUMNS = ("row_no",) + REPORT_TEXT_COLUMNS


def _positions(groups: DataFrame) -> DataFrame:
    """Day and media positions over the (small) group table."""
    by_day = Window.partitionBy("day")
    day_first = groups.withColumn("_day_first", F.min("first_id").over(by_day))
    return day_first.select(
        "*",
        F.dense_rank().over(Window.orderBy("_day_first")).cast("int").alias("day_pos"),
        F.row_number().over(by_day.orderBy("first_id")).cast("int").alias("media_pos"),
    ).drop("_day_first")


def window_groups(facts: DataFrame, rules: MediaRules, as_of=FX.DEFAULT_AS_OF,
                  days: int = FX.DEFAULT_DAYS) -> tuple[DataFrame, DataFrame]:
    """The classified window rows and the group table with positions and subtotals."""
    rows = FX.trailing_window(facts, as_of, days).withColumn("media", rules.media("adzone_name"))
    grouped = rows.groupBy("day", "media").agg(*ST.measure_aggregates())
    groups = _positions(ST.finish(grouped, keep_first_id=True))
    return rows, groups


def _groups_of(ranged: DataFrame) -> DataFrame:
    merged = ranged.groupBy("day", "media").agg(*ST.merge_partials())
    return _positions(ST.finish(merged, keep_first_id=True))


def report_group_order(facts: DataFrame, rules: MediaRules, as_of=FX.DEFAULT_AS_OF,
                       days: int = FX.DEFAULT_DAYS) -> DataFrame:
    _, groups = window_groups(facts, rules, as_of, days)
    return groups.select("day", "media", "first_id", "day_pos", "media_pos")


def _with_line_starts(groups: DataFrame) -> DataFrame:
    """Add ``start``: the report line just before each group's first row.

    Each group takes ``rows + 1`` lines (its rows and its subtotal), and each
    earlier day adds one separator line.
    """
    ordered = Window.orderBy("day_pos", "media_pos").rowsBetween(Window.unboundedPreceding, -1)
    return groups.withColumn(
        "start",
        (F.coalesce(F.sum(F.col("rows") + 1).over(ordered), F.lit(0)) + F.col("day_pos") - 1).cast(
            "bigint"
        ),
    )


def subtotal_texts(groups: DataFrame) -> DataFrame:
    """Subtotal measures rendered as report text."""
    return groups.select(
        "*",
        P.report_date("day").alias("report_date"),
        F.lit(SUBTOTAL_PID).alias("pid"),
        F.col("media").alias("adzone_name"),
        F.col("requests").cast("string").alias("request_pv"),
        F.when(F.col("rate").isNull(), F.lit("nan%"))
        .otherwise(F.concat(F.col("rate").cast("string"), F.lit("%")))
        .alias("active_ratio"),
        F.col("impressions").cast("string").alias("effect_pv"),
        F.col("clicks").cast("string").alias("click_cnt"),
        P.plain_decimal_text("revenue").alias("est_revenue"),
    )


def detail_report(facts: DataFrame, rules: MediaRules, as_of=FX.DEFAULT_AS_OF,
                  days: int = FX.DEFAULT_DAYS, span: int = DEFAULT_SPAN) -> DataFrame:
    """Detail rows, subtotal rows and day separators, numbered by ``row_no``.

    The window rows are read twice: once into a per ``(day, media, id range)``
    table of partial measures, and once to number the rows.  That small table
    is persisted, and everything else (group subtotals, positions, each
    group's first line, each range's offset inside its group) is derived from
    it.  Rows are numbered inside ``(day, media, id range)`` only, so no task
    sorts a whole group.
    """
    rows = (
        FX.trailing_window(facts, as_of, days)
        .withColumn("media", rules.media("adzone_name"))
        .withColumn("_range", F.floor(F.col("id") / F.lit(span)))
    )
    ranged = rows.groupBy("day", "media", "_range").agg(*ST.measure_aggregates()).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    groups = _with_line_starts(_groups_of(ranged))
    before = Window.partitionBy("day", "media").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    range_base = ranged.select(
        "day", "media", "_range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_offset")
    ).join(groups.select("day", "media", "start"), ["day", "media"]).select(
        "day", "media", "_range", (F.col("start") + F.col("_offset")).alias("_base")
    )
    inside = Window.partitionBy("day", "media", "_range").orderBy("id")
    detail = rows.withColumn("_r", F.row_number().over(inside)).join(
        range_base, ["day", "media", "_range"]
    ).select(
        (F.col("_base") + F.col("_r")).alias("row_no"),
        F.lit("detail").alias("row_kind"),
        P.report_date("day").alias("report_date"),
        "pid",
        "adzone_name",
        *FX.MEASURES,
    )
    return detail.unionByName(_tail_lines(groups)).select(
        F.col("row_no").cast("bigint").alias("row_no"), *DETAIL_COLUMNS[1:]
    )


def detail_from(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The detail report from classified window rows and their group table.

    For callers that already hold the group table (the export job persists it
    for the summary and the widths too).
    """
    groups = _with_line_starts(groups)
    detail = ordinal_within(rows.select("id", "day", "media", "pid", "adzone_name", *FX.MEASURES),
                            ["day", "media"], "id", name="_ord")
    detail = detail.join(groups.select("day", "media", "start"), ["day", "media"]).select(
        (F.col("start") + F.col("_ord")).alias("row_no"),
        F.lit("detail").alias("row_kind"),
        P.report_date("day").alias("report_date"),
        "pid",
        "adzone_name",
        *FX.MEASURES,
    )
    return detail.unionByName(_tail_lines(groups)).select(
        F.col("row_no").cast("bigint").alias("row_no"), *DETAIL_COLUMNS[1:]
    )


def _tail_lines(groups: DataFrame) -> DataFrame:
    """Subtotal lines, plus a blank line after the last group of each day.

    One pass over the group table: each group emits its subtotal, and the
    day's last group also the separator.
    """
    last_of_day = F.col("media_pos") == F.max("media_pos").over(Window.partitionBy("day"))
    texts = subtotal_texts(groups.withColumn("_last", last_of_day))
    end = F.col("start") + F.col("rows") + 1
    lines = F.array(
        F.struct(end.alias("row_no"), F.lit("subtotal").alias("row_kind"),
                 *[F.col(c).alias(c) for c in REPORT_TEXT_COLUMNS]),
        F.when(F.col("_last"), F.struct((end + 1).alias("row_no"), F.lit("separator").alias("row_kind"),
                                        *[F.lit("").alias(c) for c in REPORT_TEXT_COLUMNS])),
    )
    return texts.select(F.explode(F.filter(lines, lambda x: x.isNotNull())).alias("_l")).select("_l.*")


def summary_report(facts: DataFrame, rules: MediaRules, as_of=FX.DEFAULT_AS_OF,
                   days: int = FX.DEFAULT_DAYS) -> DataFrame:
    """The subtotal rows alone, renumbered from 1 in report order."""
    _, groups = window_groups(facts, rules, as_of, days)
    return summary_from_groups(groups)


def summary_from_groups(groups: DataFrame) -> DataFrame:
    numbered = groups.withColumn(
        "row_no", F.row_number().over(Window.orderBy("day_pos", "media_pos")).cast("bigint")
    )
    return subtotal_texts(numbered).select(*SUMMARY_COLUMNS)


def column_widths_of(report: DataFrame, sheet: str) -> DataFrame:
    """One row per report column: ``max(min(longest + 2, 50), floor)``."""
    longest = report.agg(*[F.coalesce(F.max(F.char_length(c)), F.lit(0)).alias(c) for c in REPORT_TEXT_COLUMNS])
    stacked = longest.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("col_pos"),
                        F.lit(c).alias("column_name"),
                        F.col(c).alias("longest"),
                        F.lit(WIDTH_FLOORS[i]).alias("floor"),
                    )
                    for i, c in enumerate(REPORT_TEXT_COLUMNS)
                ]
            )
        ).alias("c"),
    )
    return stacked.select(
        F.lit(sheet).alias("sheet"),
        F.col("c.col_pos").cast("int").alias("col_pos"),
        F.col("c.column_name").alias("column_name"),
        F.greatest(F.least(F.col("c.longest") + 2, F.lit(MAX_WIDTH)), F.col("c.floor"))
        .cast("int")
        .alias("width"),
    )


def column_widths(facts: DataFrame, rules: MediaRules, as_of=FX.DEFAULT_AS_OF,
                  days: int = FX.DEFAULT_DAYS) -> DataFrame:
    """Display widths for the detail sheet and the summary sheet.

    Widths depend only on the longest text per column, so no line numbering
    is needed: one length aggregate over the window rows as the detail sheet
    prints them, and one over the subtotal rows.  Separator lines are empty
    and never widen a column.
    """
    rows, groups = window_groups(facts, rules, as_of, days)
    detail_rows = rows.select(P.report_date("day").alias("report_date"), "pid", "adzone_name", *FX.MEASURES)
    subtotal_rows = subtotal_texts(groups).select(*REPORT_TEXT_COLUMNS)

    def longest(df: DataFrame, part: str) -> DataFrame:
        return df.agg(
            *[F.max(F.char_length(c)).alias(c) for c in REPORT_TEXT_COLUMNS],
            F.count(F.lit(1)).alias("_n"),
        ).withColumn("_part", F.lit(part))

    parts = longest(detail_rows, "detail").unionByName(longest(subtotal_rows, "subtotal"))
    # Both parts count for the detail sheet; subtotal rows alone make the summary.
    sheets = parts.select("*", F.explode(F.array(
        F.lit("detail"), F.when(F.col("_part") == "subtotal", F.lit("summary"))
    )).alias("sheet")).filter(F.col("sheet").isNotNull())
    per_sheet = sheets.groupBy("sheet").agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in REPORT_TEXT_COLUMNS],
        F.sum("_n").alias("_n"),
    )
    stacked = per_sheet.select(
        "sheet",
        "_n",
        F.explode(F.array(*[
            F.struct(F.lit(i + 1).alias("col_pos"), F.lit(c).alias("column_name"),
                     F.col(c).alias("longest"), F.lit(WIDTH_FLOORS[i]).alias("floor"))
            for i, c in enumerate(REPORT_TEXT_COLUMNS)
        ])).alias("c"),
    )
    # An empty window still has a detail sheet, but no summary.
    return stacked.filter((F.col("sheet") == "detail") | (F.col("_n") > 0)).select(
        "sheet",
        F.col("c.col_pos").cast("int").alias("col_pos"),
        F.col("c.column_name").alias("column_name"),
        F.greatest(F.least(F.col("c.longest") + 2, F.lit(MAX_WIDTH)), F.col("c.floor")).cast("int").alias("width"),
    )


def labelled(report: DataFrame) -> DataFrame:
    """The eight report columns under their header labels, in ``row_no`` order."""
    return report.select(
        *[F.col(c).alias(label) for c, label in zip(REPORT_TEXT_COLUMNS, REPORT_LABELS)]
    )
