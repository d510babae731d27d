"""Plain-Python restatements of query rules, used as brute-force checks."""

import json

import pandas as pd

ITEM_FIELDS = (("ds", "ds"), ("pid", "pid"), ("adzoneName", "adzone_name"), ("requestPv", "request_pv"),
               ("activeRatio", "ratio_raw"), ("effectPv", "effect_pv"), ("clickCnt", "click_cnt"),
               ("estRevenue", "est_revenue"))


def _reject_constant(name):
    raise ValueError(name)


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def triage(body, error):
    """(outcome, items) of one response."""
    if error is not None:
        return "transport_error", []
    if body is None:
        return "malformed", []
    try:
        j = json.loads(body, parse_float=str, parse_int=str, parse_constant=_reject_constant)
    except ValueError:
        return "malformed", []
    if not isinstance(j, dict):
        return "malformed", []
    data = j.get("data")
    lst = data.get("clickMonitorParamList") if isinstance(data, dict) else None
    if lst is not None and not isinstance(lst, list):
        return "malformed", []
    info = j.get("info")
    code = info.get("errorCode") if isinstance(info, dict) else None
    items = lst or []
    if code == "user_not_login":
        return "not_logged_in", items
    if not items:
        return "empty", []
    return "ok", items


def item_row(item):
    if not isinstance(item, dict):
        return {col: None for _, col in ITEM_FIELDS}
    return {col: _text(item.get(field)) for field, col in ITEM_FIELDS}


def responses_frame(folder):
    df = pd.read_parquet(f"{folder}/api_responses.parquet")
    return df.drop_duplicates("resp_seq")
