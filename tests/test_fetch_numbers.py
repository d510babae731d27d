"""Sequence numbers of fetched responses.  All requests and answers are made up for the tests."""

import datetime as dt

import pandas as pd
import pytest

from slotlens.sources import fetch as FE

REQUEST = "run_no bigint, request_pos int, pid string, request_date string, payload string"


def fetched(spark, runs):
    def no_items(batch):
        return pd.DataFrame({"body": ["{}"] * len(batch), "error": [None] * len(batch),
                             "fetched_at": [dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)] * len(batch)})

    rows = [(run, pos, "slot", "2025-05-01", "{}") for run in runs for pos in range(3)]
    found = FE.fetch_responses(spark.createDataFrame(rows, REQUEST), no_items, 2).collect()
    assert len(found) == len(rows)
    return [r.resp_seq for r in sorted(found, key=lambda r: (r.run_no, r.resp_seq))]


def test_large_run_numbers_get_distinct_rising_numbers(spark):
    seqs = fetched(spark, [7, 99_000_000_000, 20_250_501_121_500])
    assert seqs == sorted(set(seqs)) and len(seqs) == 9


def test_usual_run_numbers_keep_their_slots(spark):
    assert fetched(spark, [1, (1 << 31) - 1]) == [run * FE.REQUEST_SLOTS + pos for run in (1, (1 << 31) - 1) for pos in range(3)]


def test_too_few_numbers_are_an_error(spark):
    with pytest.raises(ValueError, match="too few"):
        fetched(spark, [(1 << 62) + 1])
