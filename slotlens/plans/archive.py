"""Reports for many dates or many readers at once, each made from one aggregate of the stored rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotlens import session
from slotlens.functions import parsing as P
from slotlens.functions.media import MediaRules
from slotlens.operators import facts as FX
from slotlens.operators import lists as L
from slotlens.operators import subtotals as ST
from slotlens.plans import runs as RN
from slotlens.sources import tables

# When the daily report is made, in seconds after midnight in the service's local time.
REPORT_SECOND = 12 * 3600 + 30 * 60
DAY_SECONDS = 86_400

ARCHIVE_SCHEMA = (
    "report_date date, day date, media string, rows bigint, requests bigint, rate decimal(18,2), impressions bigint, "
    "clicks bigint, revenue decimal(38,6)"
)
ACCOUNT_SCHEMA = (
    "account_id bigint, day date, media string, recipients string, rows bigint, requests bigint, rate decimal(18,2), "
    "impressions bigint, clicks bigint, revenue decimal(38,6)"
)


def report_time(as_of) -> dt.datetime:
    """The instant at which the report of a date is made."""
    midnight = dt.datetime.combine(FX.as_date(as_of), dt.time(), dt.timezone(dt.timedelta(hours=RN.SERVICE_UTC_OFFSET_HOURS)))
    return (midnight + dt.timedelta(seconds=REPORT_SECOND)).astimezone(dt.timezone.utc)


def archived_reports(facts: DataFrame, rules: MediaRules, days: int = FX.DEFAULT_DAYS) -> DataFrame:
    """The subtotals of every past report, as its rows stood when it was made.

    A row enters the first report made after it arrived and stays until its day
    leaves the window.  Rows are therefore summed once per day, partner and first
    report; running sums over these few dates give every report.  Dates on which
    nothing arrived repeat the sums before them, so no row is copied per date.
    """
    ready = F.col("create_time") + F.lit(RN.SERVICE_UTC_OFFSET_HOURS * 3600 - REPORT_SECOND)
    first = F.date_from_unix_date(F.floor((ready + F.lit(DAY_SECONDS - 1)) / F.lit(DAY_SECONDS)).cast("int"))
    rows = FX.valid_days(facts).select("*", first.alias("first_report"), F.date_add("day", days).alias("last_report"))
    arrived = rows.filter(F.col("first_report") <= F.col("last_report")).withColumn("media", rules.media("adzone_name")).groupBy(
        "day", "media", "last_report", "first_report").agg(*ST.measure_aggregates())
    order = Window.partitionBy("day", "media").orderBy("first_report")
    so_far = arrived.select(
        "day", "media", "first_report", F.coalesce(F.date_sub(F.lead("first_report").over(order), 1), "last_report").alias("until"),
        *[F.sum(c).over(order).alias(c) for c in ST.SUM_COLUMNS])
    reports = ST.finish(so_far)
    return reports.select(
        F.explode(F.sequence("first_report", "until")).alias("report_date"), *ST.SUBTOTAL_COLUMNS)


def report_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every past report, write the archive by report date and return it."""
    rules = MediaRules.from_table(tables.media_rules(spark, folder))
    path = f"{session.new_work_dir(spark, 'report_archive')}/archive"
    archived_reports(tables.slot_metrics(spark, folder), rules).hint("rebalance", "report_date").write.partitionBy(
        "report_date").parquet(path)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select("report_date", *ST.SUBTOTAL_COLUMNS)


def listed_slots(lists: DataFrame, at: dt.datetime) -> DataFrame:
    """``(account_id, pid)``: the slots of each account's newest list at a time, kept as written."""
    newest = L.latest_list_at(lists, F.lit(at)).select("list_id")
    lines = L.list_lines(lists.join(newest, "list_id", "left_semi"))
    return lines.filter(F.regexp_replace("pid", L.EDGE_SPACE_PATTERN, "") != "").select("account_id", "pid").distinct()


def account_subtotals(facts: DataFrame, rules: MediaRules, slots: DataFrame, as_of=FX.DEFAULT_AS_OF,
                      days: int = FX.DEFAULT_DAYS) -> DataFrame:
    """Subtotals of the window for each account, from the slots it lists.

    Many accounts may list one slot that holds much of the table.  Each slot is
    summed before it meets its accounts, so that they share a row per day and
    partner instead of all stored ones.
    """
    rows = FX.trailing_window(facts, as_of, days).withColumn("media", rules.media("adzone_name"))
    per_slot = rows.groupBy("pid", "day", "media").agg(*ST.measure_aggregates())
    shared = per_slot.join(slots, "pid").groupBy("account_id", "day", "media").agg(*ST.merge_partials())
    return ST.finish(shared)


def account_reports(spark: SparkSession, folder: str, as_of=FX.DEFAULT_AS_OF) -> DataFrame:
    """Write one report per account, with the recipients it goes to, and return them all."""
    at = report_time(as_of)
    slots = listed_slots(tables.read_table(spark, folder, "slot_lists"), at)
    recipients = RN.current_recipients(spark, folder, at).groupBy("account_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "address"))), lambda r: r["address"]), ", ").alias("recipients"))
    rules = MediaRules.from_table(tables.media_rules(spark, folder))
    reports = account_subtotals(tables.slot_metrics(spark, folder), rules, slots, as_of).join(recipients, "account_id", "left")
    path = f"{session.new_work_dir(spark, 'account_reports')}/reports"
    reports.hint("rebalance", "account_id").write.partitionBy("account_id").parquet(path)
    columns = spark.createDataFrame([], ACCOUNT_SCHEMA).columns
    return spark.read.schema(ACCOUNT_SCHEMA).parquet(path).select(*columns)
