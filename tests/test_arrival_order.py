"""Arrival order with very large sequence numbers and very long item lists.  All rows are made up for the tests."""

import datetime as dt
import http.client
import io
import urllib.error
import urllib.request

import pandas as pd
from pyspark.sql import functions as F

from slotlens.operators import merge as M
from slotlens.sources import fetch

SEEN = dt.datetime(2025, 5, 1)


def stored(spark):
    return spark.createDataFrame([(9, "20250101", "p", "n", "0", "0%", "0", "0", "0", 5)],
                                 "id long, ds string, pid string, adzone_name string, request_pv string, "
                                 "active_ratio string, effect_pv string, click_cnt string, est_revenue string, create_time long")


def incoming(spark, first_seq, count):
    """``count`` items of one response, then one of the next, each with its own request count."""
    positions = spark.range(count + 1)
    return positions.select(
        (F.lit(first_seq) + (F.col("id") == count).cast("long")).alias("resp_seq"),
        F.when(F.col("id") == count, 0).otherwise(F.col("id")).cast("int").alias("item_pos"),
        F.lit("20250101").alias("ds"), F.lit("p").alias("pid"), F.lit("n").alias("adzone_name"),
        (F.col("id") + 1).cast("string").alias("request_pv"),
        F.lit("0%").alias("active_ratio"), F.lit("0").alias("effect_pv"), F.lit("0").alias("click_cnt"),
        F.lit("0").alias("est_revenue"), F.lit(SEEN).alias("fetched_at"),
    )


def test_appended_ids_follow_arrival(spark):
    rows = M.append(stored(spark), incoming(spark, 1 << 62, 70_000)).orderBy("id").select("id", "request_pv").collect()
    assert [int(r.request_pv) for r in rows] == list(range(70_002))
    assert rows[0].id == 9 and len({r.id for r in rows}) == len(rows)


class CutOff(io.BytesIO):
    def read(self, *_):
        raise http.client.IncompleteRead(b"{")


def test_transport_keeps_error_bodies_and_reports_cut_off_answers(monkeypatch):
    def answer(request, timeout):
        if request.data == b"1":
            raise urllib.error.HTTPError(request.full_url, 401, "no", {}, io.BytesIO(b'{"info":{}}'))
        return CutOff() if request.data == b"2" else io.BytesIO(b"{}")

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    got = fetch.http_transport("http://endpoint.invalid/")(pd.DataFrame({"payload": ["1", "2", "3"]}))
    assert list(got["body"]) == ['{"info":{}}', None, "{}"]
    assert [e is None for e in got["error"]] == [True, False, True]
