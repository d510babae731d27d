"""Reports and dumps as text files that give back every text as it was.

Rows are written in one global order over many files: their ranges are sorted
among the files, and the file names keep the ranges' order.  Readers derive a
row's number from its file and its place there, so no row needs to carry it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotlens import session
from slotlens.operators import facts as FX
from slotlens.operators import report as R
from slotlens.sources import dump as D
from slotlens.sources import tables

# Everything in quotes and nothing trimmed: padding, commas, quotes, backslashes and line breaks survive.
CSV_OPTIONS = {
    "header": "true", "quoteAll": "true", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
}


def write_report(report: DataFrame, path: str) -> None:
    """The report under its header labels, rows in ``row_no`` order."""
    ordered = report.repartitionByRange("row_no").sortWithinPartitions("row_no")
    R.labelled(ordered).write.options(**CSV_OPTIONS).csv(path)


def numbered(rows: DataFrame, name: str = "row_no") -> DataFrame:
    """Rows read from files with ``name``, their place from 1 in the order of files and lines.

    A task reads a file from start to end, so ids that grow within a task tell the
    place in the file; the files' sizes give the rest.  Files must be read whole.
    """
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    piece = F.coalesce(F.regexp_extract("_metadata.file_name", r"-c(\d+)\.", 1).try_cast("long"), F.lit(0).cast("long"))
    placed = rows.select("*", F.struct(part.alias("part"), piece.alias("piece")).alias("_file"),
                         F.monotonically_increasing_id().alias("_at"))
    files = placed.groupBy("_file").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_file")) - F.col("_rows")
    files = files.select("_file", (before - F.col("_first") + 1).alias("_shift"))
    return placed.join(files, "_file").select(
        (F.col("_at") + F.col("_shift")).cast("bigint").alias(name), *rows.columns)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a report written by :func:`write_report`, numbered in report order; null texts come back as ''."""
    schema = ", ".join(f"{c} string" for c in R.REPORT_TEXT_COLUMNS)
    rows = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    return numbered(rows).select("row_no", *[F.coalesce(c, F.lit("")).alias(c) for c in R.REPORT_TEXT_COLUMNS])


def slot_daily_detail_export(spark: SparkSession, folder: str, as_of=FX.DEFAULT_AS_OF) -> DataFrame:
    """Export the daily report and read its detail file back from the newest finished export."""
    from slotlens.plans import jobs

    root = session.new_work_dir(spark, "detail_export")
    jobs.daily_report_job(spark, folder, root, as_of)
    return read_report(spark, f"{jobs.latest_version(spark, root, jobs.EXPORT_MARKER)}/detail")


def write_dump(facts: DataFrame, path: str) -> None:
    """Stored rows as one INSERT statement a line, in id order."""
    ordered = facts.repartitionByRange("id").sortWithinPartitions("id")
    ordered.select(D.insert_line().alias("line")).write.text(path)


def dump_export(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the stored table as a text dump in a new work folder and return its lines with their ids."""
    path = f"{session.new_work_dir(spark, 'dump_export')}/dump"
    write_dump(tables.slot_metrics(spark, folder), path)
    lines = spark.read.text(path)
    return lines.select(F.regexp_extract("value", D.FIRST_VALUE_PATTERN, 1).cast("bigint").alias("id"), F.col("value").alias("line"))
