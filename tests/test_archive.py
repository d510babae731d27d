"""Archived and per-account reports, recoveries and forecast errors on cases with known answers.  Rows are made up."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from slotlens.functions.media import MediaRules
from slotlens.plans import archive, runs

FACTS = ("id long, ds string, pid string, adzone_name string, request_pv string, active_ratio string, effect_pv string, "
         "click_cnt string, est_revenue string, create_time long")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def made(ds, hour, minute=0, second=0, day=1):
    """A stored row that arrived in April 2025 at a local time."""
    at = dt.datetime(2025, 4, day, hour, minute, second, tzinfo=dt.timezone(dt.timedelta(hours=8)))
    return (0, ds, "p", "n", "1", "1.00%", "1", "1", "1", int(at.timestamp()))


def test_rows_stand_in_the_reports_made_after_they_arrived(spark):
    facts = spark.createDataFrame([made("20250331", 12, 30), made("20250331", 12, 30, 1), made("20250301", 13, day=30), made("20250302", 13)], FACTS)
    found = {(str(r.report_date), str(r.day)): r.rows for r in archive.archived_reports(facts, MediaRules([])).collect()}
    assert found[("2025-04-01", "2025-03-31")] == 1 and found[("2025-04-02", "2025-03-31")] == 2
    assert max(found) == ("2025-04-30", "2025-03-31") and len(found) == 30


def test_a_shared_slot_counts_once_in_each_account(spark):
    facts = spark.createDataFrame([made("20250420", 9, day=21)] * 5 + [(1, "20250420", " own", "n", "7", "2%", "1", "1", "1", 0)], FACTS)
    lists = spark.createDataFrame(
        [(1, 1, "p\np\r\n \n own", 1), (2, 2, "old", 1), (3, 2, "p\n\t\n", 2), (4, 2, "later", 9), (5, 3, "own", 1)],
        "list_id long, account_id long, text string, day int").withColumn("submitted_at", F.timestamp_seconds(F.col("day") * 86400)).drop("day")
    slots = archive.listed_slots(lists, dt.datetime(1970, 1, 5, tzinfo=dt.timezone.utc))
    assert rows(slots) == [(1, " own"), (1, "p"), (2, "p"), (3, "own")]
    found = {r.account_id: (r["rows"], r.requests, r.rate) for r in archive.account_subtotals(facts, MediaRules([]), slots).collect()}
    assert found == {1: (6, 12, Decimal("1.17")), 2: (5, 5, Decimal("1.00"))}


def test_recoveries_of_responses_at_the_same_time(spark):
    day = 86400
    data = [(1, "a", "ok", 1, day), (2, "a", "malformed", 0, day), (3, "a", "ok", 2, day), (4, "a", "transport_error", 0, 3 * day),
            (5, "a", "empty", 0, 4 * day), (6, "a", "not_logged_in", 1, 9 * day), (7, "a", "not_logged_in", 0, 9 * day), (8, "b", "malformed", 0, 0)]
    outcomes = spark.createDataFrame(data, "resp_seq long, pid string, outcome string, n_items int, at long").select(
        "resp_seq", F.lit(1).alias("run_no"), "pid", F.lit("2025-04-01").alias("request_date"), "outcome", "n_items",
        F.timestamp_seconds("at").alias("fetched_at"))
    found = {r.resp_seq: (r.answered_before, r.recovered_by) for r in runs.failures_with_recovery(outcomes).collect()}
    assert found == {2: (True, 3), 4: (True, 6), 7: (True, None), 8: (False, None)}
