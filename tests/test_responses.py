"""Response triage and item flattening against a plain-Python JSON reading."""

import os

import pytest

from brute import responses_frame, triage, item_row
from stored_tables import data_root, sf_dir
from slotlens.sources import responses as RS
from slotlens.sources import tables


def folders():
    return [sf_dir("0.001"), sf_dir("0.01"), os.path.join(data_root(), "odd")]


@pytest.mark.parametrize("folder", folders())
def test_outcomes_and_items_match_python_json(spark, folder):
    pdf = responses_frame(folder)
    expected_outcomes = {}
    expected_items = {}
    for r in pdf.itertuples(index=False):
        body = None if r.body is None or (isinstance(r.body, float)) else r.body
        error = None if r.error is None or (isinstance(r.error, float)) else r.error
        outcome, items = triage(body, error)
        expected_outcomes[r.resp_seq] = (outcome, len(items))
        for pos, item in enumerate(items):
            expected_items[(r.resp_seq, pos)] = item_row(item)

    raw = tables.api_responses(spark, folder)
    got = {r.resp_seq: (r.outcome, r.n_items) for r in RS.response_outcomes(raw).collect()}
    assert got == expected_outcomes

    flat = RS.flatten_items(raw).collect()
    got_items = {(r.resp_seq, r.item_pos): {c: r[c] for c in expected_items.get((r.resp_seq, r.item_pos), {})}
                 for r in flat}
    assert got_items == expected_items


def test_bare_numbers_keep_their_literal(spark):
    # Bodies made up for the test: bare numbers, an escaped name, a bad list.
    rows = [
        (1, 1, "p", "2025-01-01", None,
         '{"data":{"clickMonitorParamList":[{"ds":"20250101","pid":"p","requestPv":12345678.90,'
         '"activeRatio":0.8385,"effectPv":1.234568E+09,"clickCnt":7,"estRevenue":123.0,'
         '"adzoneName":"a: \\"requestPv\\": 5"}]}}', None),
        (2, 1, "p", "2025-01-01", None, '{"data":{"clickMonitorParamList":"x"}}', None),
        (3, 1, "p", "2025-01-01", None, '{"info":{"errorCode":"user_not_login"},"data":null}', None),
        (4, 1, "p", "2025-01-01", None, None, "timeout"),
        (5, 1, "p", "2025-01-01", None, "<html>", None),
        (6, 1, "p", "2025-01-01", None, '{"data":{"clickMonitorParamList":[]}}', None),
    ]
    df = spark.createDataFrame(rows, "resp_seq bigint, run_no bigint, pid string, request_date string, "
                                     "fetched_at timestamp, body string, error string")
    outcomes = {r.resp_seq: r.outcome for r in RS.response_outcomes(df).collect()}
    assert outcomes == {1: "ok", 2: "malformed", 3: "not_logged_in", 4: "transport_error",
                        5: "malformed", 6: "empty"}
    item = RS.flatten_items(df).collect()[0]
    assert item.request_pv == "12345678.90"
    assert item.effect_pv == "1.234568E+09"
    assert item.est_revenue == "123.0"
    assert item.ratio_raw == "0.8385"
    assert item.adzone_name == 'a: "requestPv": 5'


def test_validation_partitions_items(spark):
    # Items made up for the test, one per rule.
    rows = [
        (1, 0, 1, "20250101", "p", "n", "1", "0.8385", "1", "1", "1"),
        (1, 1, 1, "20250101", "p", "n", "1", "n/a", "1", "1", "1"),
        (1, 2, 1, "20250231", "p", "n", "1", "0.5", "1", "1", "1"),
        (1, 3, 1, "20250101", None, "n", "1", "0.5", "1", "1", "1"),
        (1, 4, 1, "2025-01-01", "p", "n", "1", None, "1", "1", "1"),
        (1, 5, 1, "20250101", "p", "n", "1", "", "1", "1", "1"),
        (1, 6, 1, "20250101", "p", "n", "1", " 1.25 ", "1", "1", "1"),
        (1, 7, 1, "20250101", "p", "n", "1", "NaN", "1", "1", "1"),
        (1, 8, 1, "20250101", "p", "n", "1", "-0.1", "1", "1", "1"),
    ]
    items = spark.createDataFrame(rows, "resp_seq bigint, item_pos int, run_no bigint, ds string, pid string, "
                                        "adzone_name string, request_pv string, ratio_raw string, effect_pv string, "
                                        "click_cnt string, est_revenue string").withColumn(
        "fetched_at", __import__("pyspark.sql.functions", fromlist=["x"]).current_timestamp())
    kept = {r.item_pos: r.active_ratio for r in RS.valid_items(items).collect()}
    assert kept == {0: "83.85%", 5: "0.00%", 6: "125.00%", 8: "-10.00%"}
    rejected = {r.item_pos: r.reason for r in RS.rejected_items(items).collect()}
    assert rejected == {1: "bad_ratio", 2: "bad_ds", 3: "null_pid", 4: "bad_ds", 7: "bad_ratio"}


def test_text_after_the_object_is_malformed(spark):
    # Bodies made up for the test.
    good = '{"data":{"clickMonitorParamList":[{"ds":"20250101","pid":"p"}]}}'
    bodies = [good, good + " \n", good + " <html>", good + good, good + "}", good + "] x", good + "} x", "[" + good + "]"]
    df = spark.createDataFrame([(k, 1, "p", "2025-01-01", None, b, None) for k, b in enumerate(bodies)],
                               "resp_seq bigint, run_no bigint, pid string, request_date string, "
                               "fetched_at timestamp, body string, error string")
    got = {r.resp_seq: r.outcome for r in RS.response_outcomes(df).collect()}
    assert [got[k] for k in range(len(bodies))] == ["ok"] * 2 + ["malformed"] * 6


def test_bodies_of_any_size_and_repeated_keys(spark):
    # Bodies made up for the test.
    item = '{"ds":"20250101","pid":"p","requestPv":7}'
    rows = [
        (1, '{"pad":"' + "x" * (20 << 20) + '","data":{"clickMonitorParamList":[' + item + "]}}"),
        (2, '{"data":null,"data":{"clickMonitorParamList":[' + item + "," + item + "]}}"),
        (3, '{"data":{"clickMonitorParamList":[' + item),
        (4, "{'data':null}"),
        (5, '{"info":3,"data":{"clickMonitorParamList":[null,5,' + item + "]}}"),
    ]
    df = spark.createDataFrame([(k, 1, "p", "2025-01-01", None, b, None) for k, b in rows],
                               "resp_seq bigint, run_no bigint, pid string, request_date string, "
                               "fetched_at timestamp, body string, error string")
    got = {r.resp_seq: (r.outcome, r.n_items) for r in RS.response_outcomes(df).collect()}
    assert got == {1: ("ok", 1), 2: ("ok", 2), 3: ("malformed", 0), 4: ("malformed", 0), 5: ("ok", 3)}
    items = {(r.resp_seq, r.item_pos): r.request_pv for r in RS.flatten_items(df).collect()}
    assert items == {(1, 0): "7", (2, 0): "7", (2, 1): "7", (5, 0): None, (5, 1): None, (5, 2): "7"}


def test_a_body_is_parsed_twice_at_most(spark):
    bodies = spark.createDataFrame([], "resp_seq bigint, run_no bigint, pid string, request_date string, "
                                       "fetched_at timestamp, body string, error string")
    plan = RS.parse_bodies(bodies.union(bodies))._jdf.queryExecution().analyzed().toString().lower()
    # Once for the check that it is one whole value and once for its items; the third is for a list that is no array.
    assert plan.count("from_json(") == 3


def test_only_one_whole_value_is_read(spark):
    # Bodies made up for the test: the good one alone, then with text that closes or reopens what stands around it.
    good = '{"data":{"clickMonitorParamList":[{"ds": 20250101,"pid":"a"}]}}'
    after = ["", " \n", "]", "}", "," + good, "],[" + good, '],"r":[' + good, '},"r":' + good[:-1], ',"x"', ',"1"]', ',"', " x"]
    rows = [(k, good + text) for k, text in enumerate(after)]
    found = RS.parse_bodies(spark.createDataFrame(rows, "resp_seq bigint, body string").selectExpr(
        "*", "string(null) error")).orderBy("resp_seq").collect()
    assert [r.outcome for r in found] == [RS.OK] * 2 + [RS.MALFORMED] * (len(after) - 2)
