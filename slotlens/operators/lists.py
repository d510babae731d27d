"""Submitted slot lists and recipient lists.

Lists arrive as text, one entry per line.  They are exploded into rows with
their line positions, so every later step (latest list per account, changes
between submissions, coverage of listed slots) is an ordinary join or
aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotlens.operators.ordering import carry_forward

# Time ranges used to split an account's history: one day, in microseconds.
DAY_US = 86_400_000_000

# Leading or trailing Unicode white space (the White_Space property).
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def list_lines(lists: DataFrame, value: str = "pid") -> DataFrame:
    """Every line of every list: all '\\r' removed, split on '\\n', blanks kept.

    ``pos`` is the 0-based line position; a trailing newline gives a final ''.
    """
    return lists.select(
        "list_id",
        "account_id",
        F.posexplode(F.split(F.replace("text", F.lit("\r"), F.lit("")), "\n", -1)).alias("pos", value),
    ).withColumn("pos", F.col("pos").cast("int"))


def listed_pids(lists: DataFrame) -> DataFrame:
    """Distinct non-blank lines per list (lines kept exactly, padding included)."""
    return list_lines(lists).filter(F.col("pid") != "").select("list_id", "account_id", "pid").distinct()


def latest_list_at(lists: DataFrame, at: Column | None = None) -> DataFrame:
    """Per account, the list with the latest ``submitted_at`` not after ``at``.

    Ties on time go to the larger ``list_id``.  One aggregate, no window.
    """
    src = lists if at is None else lists.filter(F.col("submitted_at") <= at)
    return src.groupBy("account_id").agg(
        F.max_by("list_id", F.struct("submitted_at", "list_id")).alias("list_id")
    )


def list_in_effect_at_runs(runs: DataFrame, lists: DataFrame) -> DataFrame:
    """For each run, the account's list with the latest submission not after its start."""
    events = lists.select(
        "account_id",
        F.col("submitted_at").alias("_t"),
        F.lit(0).alias("_tie"),
        F.col("list_id").alias("_k"),
        F.col("list_id").alias("_list"),
        F.lit(None).cast("bigint").alias("run_no"),
    ).unionByName(
        runs.select(
            "account_id",
            F.col("started_at").alias("_t"),
            F.lit(1).alias("_tie"),
            F.col("run_no").alias("_k"),
            F.lit(None).cast("bigint").alias("_list"),
            "run_no",
        )
    )
    carried = carry_forward(
        events.withColumn("_t_us", F.unix_micros("_t")), ["account_id"], "_t_us", ["_t", "_tie", "_k"],
        "_list", "list_id", span=DAY_US,
    )
    return carried.filter(F.col("_tie") == 1).select("run_no", "account_id", "list_id")


def recipient_lists(lists: DataFrame) -> DataFrame:
    """Valid distinct addresses of each list in first-seen order, from 1.

    Entries are stripped of Unicode white space, empty ones dropped, and only
    entries holding both '@' and '.' kept.  A list with no kept entry yields
    no rows: it is refused.
    """
    entries = lists.select(
        "list_id",
        "account_id",
        F.posexplode(F.split("text", "\n", -1)).alias("line", "raw"),
    ).withColumn("address", F.regexp_replace("raw", EDGE_SPACE_PATTERN, ""))
    kept = entries.filter(
        (F.col("address") != "") & F.col("address").contains("@") & F.col("address").contains(".")
    )
    first = kept.groupBy("list_id", "account_id", "address").agg(F.min("line").alias("line"))
    order = Window.partitionBy("list_id").orderBy("line")
    return first.select(
        "list_id", "account_id", F.row_number().over(order).cast("int").alias("pos"), "address"
    )
