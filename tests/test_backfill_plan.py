"""Backfill requests: one per coverage gap, with the right day offset and payload."""

import datetime as dt
import json

from stored_tables import sf_dir
from slotlens.plans import runs


def test_one_request_per_gap_with_payload(spark):
    folder = sf_dir("0.01")
    as_of = dt.date(2025, 5, 1)
    gaps = {(r.account_id, r.pid, r.day) for r in runs.slot_coverage_gaps(spark, folder).collect()}
    plan = runs.backfill_plan(spark, folder).collect()
    assert {(r.account_id, r.pid, r.day) for r in plan} == gaps
    assert len(plan) == len(gaps)
    for r in plan:
        assert r.days_back == (as_of - r.day).days and 1 <= r.days_back <= 30
        assert json.loads(r.payload) == {"ds": r.day.isoformat(), "mediaClick": "1", "mediaCost": "1",
                                         "mediaPV": "1", "pid": r.pid, "type": "rtb"}


def test_request_plan_payloads(spark):
    for r in runs.request_plan(spark, sf_dir("0.001")).collect():
        assert json.loads(r.payload) == {"ds": r.request_date, "mediaClick": "1", "mediaCost": "1",
                                         "mediaPV": "1", "pid": r.pid, "type": "rtb"}
