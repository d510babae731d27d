"""Days-back settings: which submissions are accepted and the value in effect.

Per account, submissions apply in ``(submitted_at, setting_id)`` order from a
starting value of 1.  ``reset`` sets 1; ``update`` is accepted when its text is
decimal digits of any script (full-width ``１０`` reads 10) with a value from
1 to 30.  The value after each row is the last accepted value so far, which is
a running ``last(..., ignorenulls)`` over the account's rows: no state machine
in Python.  The running value is carried across day-long time ranges
(:func:`slotlens.operators.ordering.carry_forward`), so an account with a
very long history is not sorted in a single task.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotlens.operators.ordering import carry_forward, ordinal_by

# Time ranges used to split an account's history: one day, in microseconds.
DAY_US = 86_400_000_000

DEFAULT_DAYS_BACK = 1
MIN_DAYS_BACK = 1
MAX_DAYS_BACK = 30


def _decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII digit, built by rule."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


DIGITS_FROM, DIGITS_TO = _decimal_digit_map()


def typed_days_back(text) -> "F.Column":
    """The value of a days-back text made only of decimal digits, else null."""
    text = F.col(text) if isinstance(text, str) else text
    ascii_digits = F.translate(text, DIGITS_FROM, DIGITS_TO)
    return F.when(ascii_digits.rlike(r"^[0-9]+\z"), ascii_digits.try_cast("int"))


def setting_values(settings: DataFrame) -> DataFrame:
    """Each submission with whether it was accepted and the value in effect after it."""
    value = typed_days_back("days_back")
    accepted_value = (
        F.when(F.col("action") == "reset", F.lit(DEFAULT_DAYS_BACK))
        .when((F.col("action") == "update") & value.between(MIN_DAYS_BACK, MAX_DAYS_BACK), value)
    )
    timed = settings.withColumn("_accepted_value", accepted_value).withColumn("_t_us", F.unix_micros("submitted_at"))
    carried = carry_forward(timed, ["account_id"], "_t_us", ["submitted_at", "setting_id"], "_accepted_value",
                            "_after", span=DAY_US)
    return carried.withColumn("accepted", F.col("_accepted_value").isNotNull()).withColumn(
        "value_after", F.coalesce("_after", F.lit(DEFAULT_DAYS_BACK)).cast("int")
    ).drop("_accepted_value", "_after")


def setting_changes(settings: DataFrame) -> DataFrame:
    """One row per submission: its order, whether it was accepted, the value after."""
    numbered = ordinal_by(setting_values(settings), ["account_id"], "_t_us", ["submitted_at", "setting_id"],
                          "seq", span=DAY_US)
    return numbered.select(
        "setting_id",
        "account_id",
        F.col("seq").cast("int").alias("seq"),
        "action",
        "days_back",
        "accepted",
        "value_after",
        "submitted_at",
    )


def value_at_runs(runs: DataFrame, changes: DataFrame) -> DataFrame:
    """The days-back value in effect at each run's start (as-of lookup).

    Runs and submissions are interleaved in one time order per account; a run
    takes the value after the last submission not after its start.
    """
    events = changes.select(
        "account_id",
        F.col("submitted_at").alias("_t"),
        F.lit(0).alias("_tie"),
        F.col("setting_id").alias("_k"),
        F.col("value_after").alias("_value"),
        F.lit(None).cast("bigint").alias("run_no"),
        F.lit(None).cast("timestamp").alias("started_at"),
    ).unionByName(
        runs.select(
            "account_id",
            F.col("started_at").alias("_t"),
            F.lit(1).alias("_tie"),
            F.col("run_no").alias("_k"),
            F.lit(None).cast("int").alias("_value"),
            "run_no",
            "started_at",
        )
    ).withColumn("_t_us", F.unix_micros("_t"))
    carried = carry_forward(events, ["account_id"], "_t_us", ["_t", "_tie", "_k"], "_value", "days_back",
                            span=DAY_US)
    return carried.filter(F.col("_tie") == 1).select(
        "run_no",
        "account_id",
        "started_at",
        F.coalesce("days_back", F.lit(DEFAULT_DAYS_BACK)).cast("int").alias("days_back"),
    )
