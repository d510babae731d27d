"""Settings, slot lists and recipient lists against plain-Python rules."""

import os

import pandas as pd
import pytest

from stored_tables import data_root, sf_dir
from slotlens.plans import runs


def folders():
    return [sf_dir("0.01"), os.path.join(data_root(), "odd")]


def python_setting_changes(df):
    out = {}
    for account, rows in df.sort_values(["submitted_at", "setting_id"]).groupby("account_id", sort=False):
        value = 1
        for seq, r in enumerate(rows.itertuples(index=False), start=1):
            text = r.days_back
            accepted = False
            if r.action == "reset":
                accepted, value = True, 1
            elif r.action == "update" and isinstance(text, str) and text and text.isdecimal():
                v = int(text)
                if 1 <= v <= 30:
                    accepted, value = True, v
            out[r.setting_id] = (account, seq, accepted, value)
    return out


@pytest.mark.parametrize("folder", folders())
def test_setting_changes(spark, folder):
    df = pd.read_parquet(f"{folder}/day_settings.parquet")
    want = python_setting_changes(df)
    got = {r.setting_id: (r.account_id, r.seq, r.accepted, r.value_after)
           for r in runs.setting_changes(spark, folder).collect()}
    assert got == want


def test_days_back_text_rules(spark):
    # Submissions made up for the test.
    rows = [(i, 1, f"2025-01-0{i} 00:00:00", "update", t) for i, t in
            enumerate(["7", "１０", "²", " 5", "030", "0", "31", "x", "1.5"], start=1)]
    rows = [(i, a, pd.Timestamp(ts).to_pydatetime(), act, t) for i, a, ts, act, t in rows]
    df = spark.createDataFrame(rows, "setting_id bigint, account_id bigint, submitted_at timestamp, "
                                     "action string, days_back string")
    from slotlens.operators.settings import setting_changes

    got = [(r.accepted, r.value_after) for r in setting_changes(df).orderBy("setting_id").collect()]
    assert got == [(True, 7), (True, 10), (False, 10), (False, 10), (True, 30), (False, 30),
                   (False, 30), (False, 30), (False, 30)]


@pytest.mark.parametrize("folder", folders())
def test_slot_list_lines_rejoin_to_text(spark, folder):
    lines = runs.parse_slot_lists(spark, folder).toPandas()
    texts = pd.read_parquet(f"{folder}/slot_lists.parquet").set_index("list_id")["text"]
    for list_id, group in lines.groupby("list_id"):
        rebuilt = "\n".join(group.sort_values("pos")["pid"])
        assert rebuilt == texts[list_id].replace("\r", "")


def python_recipients(text):
    seen, out = set(), []
    for entry in text.split("\n"):
        entry = entry.strip()
        if entry and "@" in entry and "." in entry and entry not in seen:
            seen.add(entry)
            out.append(entry)
    return out


@pytest.mark.parametrize("folder", folders())
def test_recipient_lists(spark, folder):
    df = pd.read_parquet(f"{folder}/address_lists.parquet")
    want = {}
    for r in df.itertuples(index=False):
        for pos, address in enumerate(python_recipients(r.text), start=1):
            want[(r.list_id, pos)] = address
    got = {(r.list_id, r.pos): r.address for r in runs.recipient_lists(spark, folder).collect()}
    assert got == want


def test_recipient_rules(spark):
    # Addresses made up for the test, on reserved example domains.
    df = spark.createDataFrame(
        [(1, 1, pd.Timestamp("2025-01-01").to_pydatetime(), "a@example.com\nA@example.com\n a@example.com\t\r\nbad\n.@\n"),
         (2, 1, pd.Timestamp("2025-02-01").to_pydatetime(), "bad-entry\n  \nsomeone@localhost")],
        "list_id bigint, account_id bigint, submitted_at timestamp, text string")
    from slotlens.operators.lists import recipient_lists

    got = [(r.list_id, r.pos, r.address) for r in recipient_lists(df).orderBy("list_id", "pos").collect()]
    assert got == [(1, 1, "a@example.com"), (1, 2, "A@example.com"), (1, 3, ".@")]


def python_days_back_at_runs(settings, runs):
    changes = python_setting_changes(settings)
    ordered = settings.sort_values(["submitted_at", "setting_id"])
    out = {}
    for r in runs.itertuples(index=False):
        before = ordered[(ordered.account_id == r.account_id) & (ordered.submitted_at <= r.started_at)]
        value = changes[before.iloc[-1].setting_id][3] if len(before) else 1
        local = (r.started_at + pd.Timedelta(hours=8)).date()
        out[r.run_no] = (r.account_id, value, local - pd.Timedelta(days=value).to_pytimedelta())
    return out


@pytest.mark.parametrize("folder", folders())
def test_effective_days_back(spark, folder):
    settings = pd.read_parquet(f"{folder}/day_settings.parquet")
    runs_pdf = pd.read_parquet(f"{folder}/fetch_runs.parquet")
    want = python_days_back_at_runs(settings, runs_pdf)
    got = {r.run_no: (r.account_id, r.days_back, r.target_date)
           for r in runs.effective_days_back(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder", folders())
def test_request_plan_uses_list_in_effect(spark, folder):
    lists = pd.read_parquet(f"{folder}/slot_lists.parquet").sort_values(["submitted_at", "list_id"])
    runs_pdf = pd.read_parquet(f"{folder}/fetch_runs.parquet")
    targets = python_days_back_at_runs(pd.read_parquet(f"{folder}/day_settings.parquet"), runs_pdf)
    want = {}
    for r in runs_pdf.itertuples(index=False):
        mine = lists[(lists.account_id == r.account_id) & (lists.submitted_at <= r.started_at)]
        if not len(mine):
            continue
        lines = mine.iloc[-1].text.replace("\r", "").split("\n")
        day = targets[r.run_no][2].isoformat()
        for pos, line in enumerate(lines):
            want[(r.run_no, pos)] = (line, day)
    got = {(r.run_no, r.request_pos): (r.pid, r.request_date) for r in runs.request_plan(spark, folder).collect()}
    assert got == want
