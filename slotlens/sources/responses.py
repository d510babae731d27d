"""Landed endpoint responses: triage, item flattening and validation.

A response body is JSON of the form
``{"info": {"errorCode": ...}, "data": {"clickMonitorParamList": [item, ...]}}``
and items carry the slot's metrics.  Bodies of any size are read with a fixed
schema by ``from_json``; a body that is not JSON comes back null instead of
failing the job, and the last of repeated keys counts.  Items stay JSON text
until they are flattened, when their fields are read as text.

The endpoint sometimes sends numbers bare instead of quoted, and stored texts
must keep a number exactly as written (``12345678.90`` must not become
``1.23456789E7``).  Before parsing, bare numbers and booleans that directly
follow one of the known keys are put in quotes with one regular-expression
replacement.  A key match needs an unescaped quote on both sides of the key
name and a colon after it, which cannot occur inside a JSON string, so text
inside names is never touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.functions import parsing as P

# Item fields read from each element of data.clickMonitorParamList, and the
# column each one lands in.
ITEM_FIELDS = (
    ("ds", "ds"),
    ("pid", "pid"),
    ("adzoneName", "adzone_name"),
    ("requestPv", "request_pv"),
    ("activeRatio", "ratio_raw"),
    ("effectPv", "effect_pv"),
    ("clickCnt", "click_cnt"),
    ("estRevenue", "est_revenue"),
)

NOT_LOGGED_IN_CODE = "user_not_login"

TRANSPORT_ERROR = "transport_error"
MALFORMED = "malformed"
NOT_LOGGED_IN = "not_logged_in"
EMPTY = "empty"
OK = "ok"
OUTCOMES = (OK, EMPTY, NOT_LOGGED_IN, MALFORMED, TRANSPORT_ERROR)

_KEYS = "|".join([name for name, _ in ITEM_FIELDS] + ["errorCode"])
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
# Matches from the quote after the key: few quotes stand before a bare value, so the keys are seldom compared.
BARE_SCALAR_PATTERN = (
    rf'("(?=\s*:\s*[-0-9tf])(?<="(?:{_KEYS})")\s*:\s*)({_JSON_NUMBER}|true|false)(?=\s*[,}}\]])'
)
OBJECT_START_PATTERN = r"^[ \t\n\r]*\{"

LABEL_COLUMNS = ("resp_seq", "run_no", "pid", "request_date", "fetched_at", "error", "outcome", "n_items")


def labelled_responses(responses: DataFrame) -> DataFrame:
    """Outcome labels of the distinct responses, bodies dropped before the shuffle."""
    return parse_bodies(responses).select(*LABEL_COLUMNS).dropDuplicates(["resp_seq"])


def quoted_body(body) -> Column:
    """The body with bare scalar item values put in quotes, literals kept."""
    body = F.col(body) if isinstance(body, str) else body
    return F.regexp_replace(body, F.lit(BARE_SCALAR_PATTERN), F.lit('$1"$2"'))


BODY_SCHEMA = "r struct<info:struct<errorCode:string>,data:struct<clickMonitorParamList:array<string>>>"
ITEM_SCHEMA = ", ".join(f"{field} string" for field, _ in ITEM_FIELDS)
LIST_SCHEMA = "r struct<data:struct<clickMonitorParamList:string>>"
# Standard JSON only, with texts and numbers of any length.
STRICT_JSON = {"allowSingleQuotes": "false", "maxStringLen": str(2**31 - 1), "maxNumLen": str(2**31 - 1)}


def _with_one_value(quoted: DataFrame) -> DataFrame:
    """Add ``_one``: whether ``_quoted`` is one whole JSON value and nothing but white space.

    The text is read as the first of two list elements.  The second is the text's own
    hash: further values move it, and text that closes the list early hides it.
    """
    hashed = quoted.select("*", F.xxhash64("_quoted").cast("string").alias("_hash"))
    pair = F.concat(F.lit("["), F.col("_quoted"), F.lit(',"'), F.col("_hash"), F.lit('"]'))
    listed = hashed.select("*", F.from_json(pair, "array<string>", STRICT_JSON).alias("_pair"))
    one = (F.size("_pair") == 2) & F.get("_pair", F.lit(0)).isNotNull() & (F.get("_pair", F.lit(1)) == F.col("_hash"))
    return listed.select(*quoted.columns, F.coalesce(one, F.lit(False)).alias("_one"))


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add the item list, the outcome label and the item count.

    The body is parsed in its own projection and every label is derived from
    that column, so the parse runs once per response.  Callers should not
    filter on the labels before using ``items`` (a pushed-down filter would
    repeat the parse); :func:`items_of_parsed` explodes instead.
    """
    quoted = _with_one_value(responses.select("*", quoted_body("body").alias("_quoted")))
    named = F.concat(F.lit('{"r":'), F.col("_quoted"), F.lit("}"))
    is_object = F.col("body").rlike(OBJECT_START_PATTERN) & F.col("_one")
    parsed = quoted.select(
        *responses.columns,
        "_quoted",
        F.when(is_object, F.from_json(named, BODY_SCHEMA, STRICT_JSON)["r"]).alias("_r"),
    ).select("*", F.col("_r.data.clickMonitorParamList").alias("items"))
    # A list that is there but was not read as an array is something else.
    as_text = F.from_json(named, LIST_SCHEMA, STRICT_JSON)["r"]["data"]["clickMonitorParamList"]
    list_not_array = F.col("items").isNull() & as_text.isNotNull()
    outcome = (
        F.when(F.col("error").isNotNull(), F.lit(TRANSPORT_ERROR))
        .when(F.col("_r").isNull() | list_not_array, F.lit(MALFORMED))
        .when(F.coalesce(F.col("_r.info.errorCode") == F.lit(NOT_LOGGED_IN_CODE), F.lit(False)), F.lit(NOT_LOGGED_IN))
        .when(F.coalesce(F.size("items"), F.lit(0)) <= 0, F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )
    labelled = parsed.select(*responses.columns, "items", outcome.alias("outcome"))
    return labelled.select(
        "*",
        F.when(F.col("outcome").isin(TRANSPORT_ERROR, MALFORMED), F.lit(0))
        .otherwise(F.greatest(F.coalesce(F.size("items"), F.lit(0)), F.lit(0)))
        .cast("int")
        .alias("n_items"),
    )


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Outcome label and item count of every distinct landed response."""
    return labelled_responses(responses).select(
        "resp_seq", "run_no", "pid", "request_date", "fetched_at", "outcome", "n_items"
    )


def flatten_items(responses: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per item of each response labelled ok or not_logged_in.

    Adds the response's ``fetched_at`` and requested ``pid``/``request_date``
    under ``request_pid``/``request_date`` for callers that need them.  Bodies
    are parsed where they are read; replayed copies are dropped afterwards on
    ``(resp_seq, item_pos)``, so only item rows are shuffled.
    """
    items = items_of_parsed(parse_bodies(responses))
    return items.dropDuplicates(["resp_seq", "item_pos"]) if distinct else items


def items_of_parsed(parsed: DataFrame) -> DataFrame:
    """The items of responses already labelled by :func:`parse_bodies`."""
    carried = F.when(F.col("outcome").isin(OK, NOT_LOGGED_IN), F.col("items"))
    exploded = parsed.select(
        "resp_seq",
        "run_no",
        F.col("pid").alias("request_pid"),
        "request_date",
        "fetched_at",
        F.posexplode(carried).alias("item_pos", "_item"),
    )
    read = exploded.withColumn("_item", F.from_json("_item", ITEM_SCHEMA, STRICT_JSON))
    return read.select(
        "resp_seq",
        "run_no",
        F.col("item_pos").cast("int").alias("item_pos"),
        *[F.col("_item")[field].alias(col) for field, col in ITEM_FIELDS],
        "request_pid",
        "request_date",
        "fetched_at",
    )


FLAT_COLUMNS = ("resp_seq", "run_no", "item_pos") + tuple(col for _, col in ITEM_FIELDS)


def with_reject_reason(items: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation failure of an item, or null."""
    reason = (
        F.when(F.col("pid").isNull(), F.lit("null_pid"))
        .when(P.slot_day("ds").isNull(), F.lit("bad_ds"))
        .when(~P.ratio_is_valid("ratio_raw"), F.lit("bad_ratio"))
    )
    return items.withColumn("reason", reason)


REJECT_COLUMNS = ("resp_seq", "item_pos", "run_no", "reason", "ds", "pid", "adzone_name", "ratio_raw")


def valid_items(items: DataFrame) -> DataFrame:
    """Items that pass validation, with the ratio rendered as percent text."""
    checked = with_reject_reason(items).filter(F.col("reason").isNull())
    return checked.select(
        "resp_seq",
        "item_pos",
        "run_no",
        "ds",
        P.slot_day("ds").alias("day"),
        "pid",
        "adzone_name",
        "request_pv",
        P.ratio_to_percent("ratio_raw").alias("active_ratio"),
        "effect_pv",
        "click_cnt",
        "est_revenue",
        "fetched_at",
    )


def rejected_items(items: DataFrame) -> DataFrame:
    """Items that fail validation, each with the first reason that applies."""
    return with_reject_reason(items).filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
