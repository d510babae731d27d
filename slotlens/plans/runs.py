"""Fetch runs: status, recent runs, outages, settings, plans and coverage.

Responses are labelled once (see :mod:`slotlens.sources.responses`) and every
query here is an aggregate of those labels joined to the small ``fetch_runs``
table on ``run_no``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotlens.functions import parsing as P
from slotlens.operators import facts as FX
from slotlens.operators import lists as L
from slotlens.operators import settings as S
from slotlens.operators.ordering import carry_forward
from slotlens.sources import responses as RS
from slotlens.sources import tables

FAILED_PREFIX = "失败: "
SUCCEEDED = "成功"

REQUEST_TYPE = "rtb"
SERVICE_UTC_OFFSET_HOURS = 8


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return RS.labelled_responses(tables.api_responses(spark, folder))


def outcome_counts(labelled: DataFrame, keys) -> list:
    return [
        F.count_if(F.col("outcome") == F.lit(o)).alias(f"n_{o}") for o in RS.OUTCOMES
    ]


def run_status_of(runs: DataFrame, labelled: DataFrame) -> DataFrame:
    per_run = labelled.groupBy("run_no").agg(
        *outcome_counts(labelled, ["run_no"]),
        F.min(
            F.when(F.col("outcome") == RS.TRANSPORT_ERROR, F.struct("resp_seq", "error"))
        ).alias("_first_error"),
    )
    joined = runs.join(per_run, "run_no", "left")
    status = F.when(
        F.col("_first_error").isNotNull(), F.concat(F.lit(FAILED_PREFIX), F.col("_first_error.error"))
    ).otherwise(F.lit(SUCCEEDED))
    return joined.select(
        "run_no",
        "account_id",
        F.col("started_at").alias("execution_time"),
        status.alias("status"),
        *[F.coalesce(F.col(f"n_{o}"), F.lit(0)).cast("bigint").alias(f"n_{o}") for o in RS.OUTCOMES],
    )


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    """One status per fetch run with counts per response outcome."""
    return run_status_of(tables.fetch_runs(spark, folder), _labelled(spark, folder))


def recent_runs_of(status: DataFrame, n: int = 10) -> DataFrame:
    newest_first = Window.partitionBy("account_id").orderBy(
        F.col("execution_time").desc(), F.col("run_no").desc()
    )
    kept = status.withColumn("_rn", F.row_number().over(newest_first)).filter(F.col("_rn") <= n)
    kept_count = Window.partitionBy("account_id")
    return kept.select(
        "account_id",
        (F.count(F.lit(1)).over(kept_count) - F.col("_rn") + 1).cast("int").alias("pos"),
        "run_no",
        "execution_time",
        "status",
    )


def recent_runs(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The last ``n`` runs per account, oldest first."""
    return recent_runs_of(run_status(spark, folder), n)


def login_outage_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose every response said the session was not logged in."""
    per_run = _labelled(spark, folder).groupBy("run_no").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("outcome") != RS.NOT_LOGGED_IN).alias("_other"),
    )
    outage = per_run.filter(F.col("_other") == 0)
    return tables.fetch_runs(spark, folder).join(outage, "run_no").select(
        "run_no", "account_id", "started_at", "trigger", F.col("responses").cast("bigint")
    )


def account_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and requested day: responses by outcome and slots with data."""
    labelled = _labelled(spark, folder).join(
        tables.fetch_runs(spark, folder).select("run_no", "account_id"), "run_no"
    )
    return labelled.groupBy("account_id", F.to_date("request_date").alias("request_day")).agg(
        F.count(F.lit(1)).alias("responses"),
        *outcome_counts(labelled, []),
        F.count_distinct(F.when(F.col("outcome") == RS.OK, F.col("pid"))).alias("slots_ok"),
    ).select(
        "account_id", "request_day", "responses", *[f"n_{o}" for o in RS.OUTCOMES], "slots_ok"
    )


def setting_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of days-back submissions: accepted or not, and the value after."""
    return S.setting_changes(tables.read_table(spark, folder, "day_settings")).drop("submitted_at")


def effective_days_back_of(spark: SparkSession, folder: str) -> DataFrame:
    changes = S.setting_values(tables.read_table(spark, folder, "day_settings"))
    runs = tables.fetch_runs(spark, folder)
    at_runs = S.value_at_runs(runs, changes)
    return at_runs.withColumn(
        "target_date",
        F.date_sub(P.local_date("started_at", SERVICE_UTC_OFFSET_HOURS), F.col("days_back")),
    )


def effective_days_back(spark: SparkSession, folder: str) -> DataFrame:
    """The days-back value in effect at each run and the day it requests."""
    return effective_days_back_of(spark, folder).select(
        "run_no", "account_id", "started_at", "days_back", "target_date"
    )


def payload(day_text, pid) -> "F.Column":
    """The request body for one slot and day."""
    return F.to_json(
        F.struct(
            day_text.alias("ds"),
            F.lit("1").alias("mediaClick"),
            F.lit("1").alias("mediaCost"),
            F.lit("1").alias("mediaPV"),
            pid.alias("pid"),
            F.lit(REQUEST_TYPE).alias("type"),
        )
    )


def request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, one request per line of the account's list in effect."""
    runs = tables.fetch_runs(spark, folder)
    lists = tables.read_table(spark, folder, "slot_lists")
    in_effect = L.list_in_effect_at_runs(runs, lists).filter(F.col("list_id").isNotNull())
    targets = effective_days_back_of(spark, folder).select("run_no", "target_date")
    lines = L.list_lines(lists).select("list_id", "pos", "pid")
    planned = in_effect.join(targets, "run_no").join(lines, "list_id")
    date_text = F.date_format("target_date", "yyyy-MM-dd")
    return planned.select(
        "run_no",
        F.col("pos").alias("request_pos"),
        "pid",
        date_text.alias("request_date"),
        payload(date_text, F.col("pid")).alias("payload"),
    )


def failures_with_recovery(outcomes: DataFrame) -> DataFrame:
    """Requests without a usable answer, each with the first later response that has items.

    A recovery answers the same slot and day; responses follow ``(fetched_at, resp_seq)``.
    A slot may be asked for all day long, so its responses are matched inside
    time ranges, and each range hands its first answer to the ranges before it.
    """
    keys = ["pid", "request_date"]
    answer = F.when(F.col("n_items") > 0, F.struct("fetched_at", "resp_seq"))
    # The next answer is the last one before when time runs backwards.
    turned = outcomes.select("*", answer.alias("_answer"), (-F.unix_micros("fetched_at")).alias("_back"), (-F.col("resp_seq")).alias("_seq"))
    matched = carry_forward(turned, keys, "_back", ["_back", "_seq"], "_answer", "_next", span=L.DAY_US)
    first = turned.groupBy(*keys).agg(F.min("_answer").alias("_first"))
    failed = F.col("outcome").isin(RS.TRANSPORT_ERROR, RS.MALFORMED) | ((F.col("outcome") == RS.NOT_LOGGED_IN) & (F.col("n_items") == 0))
    return matched.filter(failed).join(first, keys).select(
        "resp_seq", "run_no", "pid", "request_date", "outcome", F.col("fetched_at").alias("failed_at"),
        F.coalesce(F.col("_first") < F.struct("fetched_at", "resp_seq"), F.lit(False)).alias("answered_before"),
        F.col("_next.resp_seq").alias("recovered_by"), F.col("_next.fetched_at").alias("recovered_at"))


def failed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that got no usable answer, and the later response that made up for each."""
    return failures_with_recovery(RS.response_outcomes(tables.api_responses(spark, folder)))


def response_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the seconds from its start to its last landed response, to spot days with a slow endpoint."""
    per_run = tables.api_responses(spark, folder).groupBy("run_no", "resp_seq").agg(
        F.max("fetched_at").alias("fetched_at")).groupBy("run_no").agg(
        F.count("*").alias("responses"), F.max("fetched_at").alias("last_fetched_at"))
    seconds = (F.unix_micros("last_fetched_at") - F.unix_micros(F.col("started_at").cast("timestamp"))) / F.lit(1e6)
    return tables.fetch_runs(spark, folder).join(per_run, "run_no", "left").select(
        "run_no", "account_id", "started_at", P.local_date("started_at", SERVICE_UTC_OFFSET_HOURS).alias("run_day"),
        F.coalesce("responses", F.lit(0)).cast("bigint").alias("responses"), "last_fetched_at",
        seconds.alias("seconds"), (seconds / F.col("responses")).alias("seconds_per_response"))


def response_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: planned requests against landed responses, items kept and rejected."""
    runs = tables.fetch_runs(spark, folder)
    planned = request_plan(spark, folder).groupBy("run_no").agg(F.count(F.lit(1)).alias("planned"))
    landed = _labelled(spark, folder).groupBy("run_no").agg(F.count(F.lit(1)).alias("responses"))
    items = RS.with_reject_reason(RS.flatten_items(tables.api_responses(spark, folder)))
    per_item = items.groupBy("run_no").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("reason").isNull()).alias("kept"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    out = runs.join(planned, "run_no", "left").join(landed, "run_no", "left").join(per_item, "run_no", "left")
    zero = F.lit(0).cast("bigint")
    cols = {c: F.coalesce(F.col(c), zero).cast("bigint") for c in ("planned", "responses", "items", "kept", "rejected")}
    return out.select(
        "run_no", "account_id", *[cols[c].alias(c) for c in cols],
        (cols["planned"] - cols["responses"]).alias("missing"),
    )


def parse_slot_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each submitted slot list as its ordered lines."""
    return L.list_lines(tables.read_table(spark, folder, "slot_lists")).select(
        "list_id", "account_id", "pos", "pid"
    )


def recipient_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Valid distinct recipient addresses per submitted list."""
    return L.recipient_lists(tables.read_table(spark, folder, "address_lists"))


DEFAULT_RECIPIENTS_AT = dt.datetime(2025, 5, 1, 4, 30, 0, tzinfo=dt.timezone.utc)


def _utc(at) -> dt.datetime:
    """An instant as an aware UTC datetime; naive values are read as UTC."""
    if isinstance(at, str):
        at = dt.datetime.fromisoformat(at)
    return at.replace(tzinfo=dt.timezone.utc) if at.tzinfo is None else at.astimezone(dt.timezone.utc)


def current_recipients(spark: SparkSession, folder: str, at=DEFAULT_RECIPIENTS_AT) -> DataFrame:
    """Per account, the addresses of its latest accepted list at time ``at`` (UTC)."""
    lists = tables.read_table(spark, folder, "address_lists")
    addresses = L.recipient_lists(lists)
    accepted = lists.join(addresses.select("list_id").distinct(), "list_id", "left_semi")
    latest = L.latest_list_at(accepted, F.lit(_utc(at)))
    return latest.join(addresses.drop("account_id"), "list_id").select("account_id", "list_id", "pos", "address")


def slot_list_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Slots added to or removed from each account's list at every submission."""
    lists = tables.read_table(spark, folder, "slot_lists")
    order = Window.partitionBy("account_id").orderBy("submitted_at", "list_id")
    pairs = lists.select("list_id", "account_id", F.lag("list_id").over(order).alias("prev_id"))
    pids = L.listed_pids(lists).select("list_id", "pid")
    current = pairs.join(pids, "list_id")
    added = current.join(
        pids.withColumnRenamed("list_id", "prev_id"), ["prev_id", "pid"], "left_anti"
    ).select("account_id", "list_id", "pid", F.lit("added").alias("change"))
    previous = pairs.filter(F.col("prev_id").isNotNull()).join(
        pids.withColumnRenamed("list_id", "prev_id"), "prev_id"
    )
    removed = previous.join(pids, ["list_id", "pid"], "left_anti").select(
        "account_id", "list_id", "pid", F.lit("removed").alias("change")
    )
    return added.unionByName(removed)


def slot_config_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Slots stored but listed nowhere, and listed slots never stored."""
    lists = tables.read_table(spark, folder, "slot_lists")
    latest = L.latest_list_at(lists)
    listed = L.listed_pids(lists).join(latest.select("list_id"), "list_id", "left_semi").select(
        "pid", F.lit(True).alias("_listed")
    ).distinct()
    stored = tables.slot_metrics(spark, folder).select("pid").distinct().withColumn("_stored", F.lit(True))
    both = listed.join(stored, "pid", "full_outer")
    return both.filter(F.col("_listed").isNull() | F.col("_stored").isNull()).select(
        "pid", F.when(F.col("_stored").isNull(), F.lit("never_stored")).otherwise(F.lit("unlisted")).alias("side")
    )


def slot_coverage_gaps(spark: SparkSession, folder: str, as_of=FX.DEFAULT_AS_OF) -> DataFrame:
    """Listed slots with no stored row for a day of the 30 days before ``as_of``."""
    from slotlens.plans.backfill import coverage_gaps

    return coverage_gaps(
        tables.read_table(spark, folder, "slot_lists"), tables.slot_metrics(spark, folder), as_of
    )


def backfill_plan(spark: SparkSession, folder: str, as_of=FX.DEFAULT_AS_OF) -> DataFrame:
    """One re-fetch request per coverage gap of the window."""
    as_of = FX.as_date(as_of)
    gaps = slot_coverage_gaps(spark, folder, as_of)
    return gaps.select(
        "account_id",
        "pid",
        "day",
        F.datediff(F.lit(as_of), F.col("day")).cast("int").alias("days_back"),
        payload(F.date_format("day", "yyyy-MM-dd"), F.col("pid")).alias("payload"),
    )
