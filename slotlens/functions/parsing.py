"""Column expressions that read the stored text columns.

Stored measures are text, as the endpoint delivered them.  These helpers turn
them into typed values with built-in expressions only, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stored number: optional sign, digits with an optional fraction (".5" and
# "5." included), optional exponent.  No white space, no grouping commas.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A stored percent once every '%' is removed: ASCII digits with at most one dot.
PERCENT_BODY_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# A ratio as the endpoint sends it: a finite decimal, surrounding space allowed.
RATIO_PATTERN = r"^[ \t\n\r\f\u000B]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\u000B]*\z"

# Eight ASCII digits; whether they form a real date is checked by parsing.
DS_PATTERN = r"^[0-9]{8}\z"

COUNT_TYPE = "bigint"
# Holds every 64-bit integer with 18 decimals, so that reading a count rounds nothing up.
COUNT_TEXT_TYPE = "decimal(38,18)"
REVENUE_TYPE = "decimal(38,6)"
RATE_TYPE = "decimal(20,6)"
EXACT_TYPE = "decimal(38,6)"

# Numbers that may have more than six decimals, and plain ones with more than 18.
LONG_FRACTION_PATTERN = r"\.[0-9]{7}|[eE]"
ENDLESS_FRACTION_PATTERN = r"^([^.eE]*\.[0-9]{18})[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slot_day(ds) -> Column:
    """The slot day of a ``yyyyMMdd`` text, or null unless it is a real date."""
    ds = _col(ds)
    parts = [F.substring(ds, start, length) for start, length in ((1, 4), (5, 2), (7, 2))]
    # Casting reads a date faster than a pattern does.
    return F.when(ds.rlike(DS_PATTERN), F.concat_ws("-", *parts).try_cast("date"))


def exact_number(text) -> Column:
    """A stored measure text as an exact decimal, null when it is no number."""
    text = _col(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(EXACT_TYPE))


def number_parts(text) -> tuple[Column, Column]:
    """A stored number cut after its sixth decimal: what stands before the cut, and the small rest.

    The rest is null where nothing is left.  Sums of the two columns together are
    exact to 18 decimals, where a sum of rounded numbers could reach the next
    whole one.  Decimals after the 18th are dropped.
    """
    text = _col(text)
    wide = F.when(
        text.rlike(LONG_FRACTION_PATTERN),
        F.regexp_replace(text, ENDLESS_FRACTION_PATTERN, "$1").try_cast(COUNT_TEXT_TYPE),
    )
    rest = wide % F.lit(Decimal("0.000001"))
    head = F.when(wide.isNotNull(), (wide - rest).cast(EXACT_TYPE)).otherwise(text.try_cast(EXACT_TYPE))
    return F.when(is_number(text), head), F.when(is_number(text), rest)


def percent_parts(text) -> tuple[Column, Column]:
    """The number of a valid percent text, cut like :func:`number_parts`."""
    head, rest = number_parts(F.replace(_col(text), F.lit("%"), F.lit("")))
    return F.when(is_percent(text), head), F.when(is_percent(text), rest)


def count_value(text) -> Column:
    """A count measure truncated toward zero; null if absent or beyond 64 bits."""
    text = _col(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(COUNT_TEXT_TYPE)).try_cast(COUNT_TYPE)


def revenue_value(text) -> Column:
    """Revenue rounded half up to six decimals; null if absent."""
    return exact_number(text).try_cast(REVENUE_TYPE)


def percent_value(text) -> Column:
    """A stored ``xx.xx%`` text as a number of percent, null unless valid.

    The text must contain '%' and, with every '%' removed, be ASCII digits with
    at most one dot.  Signs, spaces, exponents and a bare number give null.
    """
    text = _col(text)
    body = F.replace(text, F.lit("%"), F.lit(""))
    return F.when(
        text.contains("%") & body.rlike(PERCENT_BODY_PATTERN),
        body.try_cast(RATE_TYPE),
    )


def is_number(text) -> Column:
    """True for a number of any size, also one that no stored type can hold."""
    return _col(text).rlike(NUMBER_PATTERN)


def is_percent(text) -> Column:
    """True for a percent text of any size."""
    text = _col(text)
    return text.contains("%") & F.replace(text, F.lit("%"), F.lit("")).rlike(PERCENT_BODY_PATTERN)


def ratio_is_valid(raw) -> Column:
    """True when a raw ratio is null, '' or a finite decimal number."""
    raw = _col(raw)
    as_double = raw.try_cast("double")
    return (
        raw.isNull()
        | (raw == F.lit(""))
        | (raw.rlike(RATIO_PATTERN) & (F.abs(as_double) < F.lit(float("inf"))))
    )


# From here on the shortest digits that tell a double from its neighbours may end before the second decimal.
LONG_DOUBLE = 1e13
# Doubles below this one fit a decimal with all their digits.
LARGEST_EXACT = 1e37
_HALF_WORD = 1 << 62


def _all_digits(value: Column) -> Column:
    """A double between the two bounds above with its exact digits, two of them decimals (ties to even)."""
    size = F.abs(value)
    # Taking out a power of two is exact, and so is the difference.
    high = F.floor(size / F.lit(float(_HALF_WORD)))
    low = size - high.cast("double") * F.lit(float(_HALF_WORD))
    whole = F.floor(low)
    cents = F.rint((low - whole.cast("double")) * 100).cast("int")
    total = high.cast("decimal(19,0)") * F.lit(Decimal(_HALF_WORD)) + (whole + F.floor(cents / 100)).cast("decimal(19,0)")
    return F.concat(F.when(value < 0, "-").otherwise(""), total.cast("decimal(38,0)").cast("string"), F.lit("."),
                    F.lpad((cents % 100).cast("string"), 2, "0"))


def ratio_to_percent(raw) -> Column:
    """Render a fractional ratio as a two-decimal percent text such as ``83.85%``.

    Null and '' read as 0.  The ratio is multiplied by 100 in double arithmetic
    and printed with exactly two decimals, correctly rounded from that double.
    There is no range check; from 1e37 on, digits after the 17th are zeros.
    """
    raw = _col(raw)
    value = F.when(raw.isNull() | (raw == F.lit("")), F.lit(0.0)).otherwise(
        raw.try_cast("double")
    ) * F.lit(100.0)
    plain = F.call_function("format_number", value, F.lit("0.00"))
    is_long = (F.abs(value) >= F.lit(LONG_DOUBLE)) & (F.abs(value) < F.lit(LARGEST_EXACT))
    return F.concat(F.when(is_long, _all_digits(value)).otherwise(plain), F.lit("%"))


def report_date(day) -> Column:
    """A date as the report shows it, ``yyyy/MM/dd``."""
    return F.date_format(_col(day), "yyyy/MM/dd")


def plain_decimal_text(value) -> Column:
    """A decimal in plain notation, trailing zeros trimmed, one decimal kept.

    ``2.200000`` becomes ``2.2`` and ``0.000000`` becomes ``0.0``.
    """
    text = _col(value).cast("string")
    trimmed = F.regexp_replace(text, r"0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def epoch_instant(seconds) -> Column:
    """Epoch seconds as a timestamp."""
    return F.timestamp_seconds(_col(seconds))


def local_date(ts, offset_hours: int = 8) -> Column:
    """The calendar date of an instant in the service's fixed UTC offset.

    Days are counted from epoch seconds, so the session time zone has no say.
    """
    seconds = F.unix_seconds(_col(ts).cast("timestamp")) + F.lit(offset_hours * 3600)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
