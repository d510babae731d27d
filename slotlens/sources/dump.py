"""Rows recovered from a text dump of the slot table.

The dump is read as data, one line per row of ``sql_dump``; nothing in it is
executed.  A line is a row when it is one complete
``INSERT INTO `slot_monitor` (...) VALUES (...);`` statement with exactly ten
values.  One anchored regular expression matches and splits such a line; a
quoted value is unescaped by cutting it into escape pairs and plain runs and
mapping each pair, so ``\\\\n`` (an escaped backslash, then ``n``) stays right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotlens.operators import facts as FX
from slotlens.operators import merge as M

DUMP_TABLE = "slot_monitor"
VALUE_COLUMNS = ("id", "ds", "pid", "adzone_name", "request_pv", "active_ratio", "effect_pv",
                 "click_cnt", "est_revenue", "create_time")
TEXT_VALUES = VALUE_COLUMNS[1:-1]

_INT = r"(-?[0-9]++)"
# Possessive repeats: a long value takes no stack and is never tried twice.
_QUOTED = r"'[^'\\]*+(?:\\.[^'\\]*+)*+'"
_TEXT = rf"({_QUOTED}|NULL)"
_SEP = r"\s*,\s*"
_NAMES = r"\(\s*`[^`]+`(?:\s*,\s*`[^`]+`){9}\s*\)"
_FIRST = rf"^INSERT INTO `{DUMP_TABLE}`\s*{_NAMES}\s*VALUES\s*\(\s*" + _INT
_LAST = _INT + r"\s*\)\s*;\s*\z"
ROW_PATTERN = (
    _FIRST + _SEP + _SEP.join([_TEXT] * 8) + _SEP + _LAST
)

# MySQL escape sequences and what each one stands for; any other escaped
# character stands for itself.  Pattern wildcards keep their backslash.
MYSQL_ESCAPES = {
    "0": "\u0000",
    "'": "'",
    '"': '"',
    "b": "\b",
    "n": "\n",
    "r": "\r",
    "t": "\t",
    "Z": "\u001a",
    "\\": "\\",
    "%": "\\%",
    "_": "\\_",
}


def unescape(quoted: Column) -> Column:
    """A quoted dump value without its quotes and with escapes resolved; NULL gives null."""
    inner = F.substring(quoted, F.lit(2), F.length(quoted) - 2)
    tokens = F.regexp_extract_all(inner, F.lit(r"(?s)(\\.|[^\\]+)"), F.lit(1))

    def resolve(tok):
        escaped = F.substring(tok, 2, 1)
        mapped = None
        for ch, out in MYSQL_ESCAPES.items():
            mapped = (F.when(escaped == F.lit(ch), F.lit(out)) if mapped is None
                      else mapped.when(escaped == F.lit(ch), F.lit(out)))
        return F.when(tok.startswith("\\"), mapped.otherwise(escaped)).otherwise(tok)

    text = F.array_join(F.transform(tokens, resolve), "")
    return F.when(quoted == F.lit("NULL"), F.lit(None).cast("string")).otherwise(text)


def _matched(lines: DataFrame) -> DataFrame:
    """``lines`` with ``_is_row``: whether a line is complete and its integers fit 64 bits."""
    fits = [F.regexp_extract("line", pattern, 1).try_cast("bigint").isNotNull() for pattern in (_FIRST, rf",\s*+{_LAST}")]
    return lines.withColumn("_is_row", F.col("line").rlike(ROW_PATTERN) & fits[0] & fits[1])


# The id of a line that :func:`insert_line` wrote.
FIRST_VALUE_PATTERN = r"VALUES \((-?[0-9]+),"
# What a quoted value can't hold as it is, in the order in which it is escaped.
WRITTEN_ESCAPES = (("\\", "\\\\"), ("'", "\\'"), ("\n", "\\n"), ("\r", "\\r"))


def insert_line() -> Column:
    """A stored row as the INSERT statement that :func:`dump_rows` reads back unchanged."""

    def quoted(name: str) -> Column:
        text = F.col(name)
        for plain, escaped in WRITTEN_ESCAPES:
            text = F.replace(text, F.lit(plain), F.lit(escaped))
        return F.coalesce(F.concat(F.lit("'"), text, F.lit("'")), F.lit("NULL"))

    names = ", ".join(f"`{c}`" for c in VALUE_COLUMNS)
    values = [quoted(c) if c in TEXT_VALUES else F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in VALUE_COLUMNS]
    return F.concat(F.lit(f"INSERT INTO `{DUMP_TABLE}` ({names}) VALUES ("), F.concat_ws(", ", *values), F.lit(");"))


# The values list of a line already known to be a row, and one value in it.
VALUES_PATTERN = r"(?s)\)\s*VALUES\s*\((.*)\)\s*;\s*\z"
VALUE_TOKEN = rf"({_QUOTED}|NULL|-?[0-9]+)"


def dump_rows(lines: DataFrame) -> DataFrame:
    """One row per complete ten-value INSERT line, values unescaped.

    The full-line pattern decides which lines are rows; the values of such a
    line are then cut into their ten tokens in one pass.
    """
    rows = _matched(lines).filter(F.col("_is_row"))
    values = F.regexp_extract("line", VALUES_PATTERN, 1)
    tokens = rows.select("line_no", F.regexp_extract_all(values, F.lit(VALUE_TOKEN), F.lit(1)).alias("_v"))
    return tokens.select(
        "line_no",
        F.col("_v")[0].try_cast("bigint").alias("id"),
        *[unescape(F.col("_v")[i + 1]).alias(c) for i, c in enumerate(TEXT_VALUES)],
        F.col("_v")[9].try_cast("bigint").alias("create_time"),
    )


def dump_rejects(lines: DataFrame) -> DataFrame:
    """Lines that start an INSERT but are not one complete row."""
    return _matched(lines).filter(F.col("line").startswith("INSERT INTO") & ~F.col("_is_row")).select(
        "line_no", "line", F.char_length("line").cast("int").alias("length")
    )


def dump_import(lines: DataFrame) -> DataFrame:
    """The dump's rows merged on ``(ds, pid)``, the largest dump id winning."""
    return M.merge_versions(M.stored_versions(dump_rows(lines))).select(*M.FACT_COLUMNS)


def dump_as_stored(lines: DataFrame) -> DataFrame:
    """dump_import's rows keyed for comparison with stored rows."""
    return dump_import(lines).select("ds", "pid", *FX.TEXT_COLUMNS)
