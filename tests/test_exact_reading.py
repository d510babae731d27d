"""Texts and dates that are easily read slightly wrong.  All values are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from slotlens.functions import parsing as P
from slotlens.sources import dump


def test_counts_are_truncated_not_rounded(spark):
    rows = [("1.9999999", 1), ("-1.9999999", -1), ("9223372036854775807", 9223372036854775807), ("1E+40", None), ("2", 2)]
    got = spark.createDataFrame(rows, "t string, e long").select(P.count_value("t").alias("v"), "e").collect()
    assert all(r.v == r.e for r in got)


def test_local_date_does_not_depend_on_the_session_zone(spark):
    instants = spark.range(1).select(F.timestamp_seconds(F.lit(1746093600)).alias("a"), F.timestamp_seconds(F.lit(1746115200)).alias("b"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Shanghai", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = instants.select(P.local_date("a").alias("a"), P.local_date("b").alias("b")).first()
            assert (row.a, row.b) == (dt.date(2025, 5, 1), dt.date(2025, 5, 2))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_dump_values_of_any_length_and_escapes(spark):
    names = ", ".join(f"`{c}`" for c in dump.VALUE_COLUMNS)

    def line(number, name):
        return f"INSERT INTO `slot_monitor` ({names}) VALUES ({number}, '20250101', 'p', '{name}', '1', '2%', '3', '4', '5', 6);"

    rows = [(1, line(1, "x" * 200_000)), (2, line(2, r"50\% a\_b it\'s")), (3, line("9" * 30, "big"))]
    lines = spark.createDataFrame(rows, "line_no long, line string")
    got = {r.id: r.adzone_name for r in dump.dump_rows(lines).collect()}
    assert got == {1: "x" * 200_000, 2: r"50\% a\_b it's"}
    assert [r.line_no for r in dump.dump_rejects(lines).collect()] == [3]


def test_dump_integers_up_to_the_largest(spark):
    names = ", ".join(f"`{c}`" for c in dump.VALUE_COLUMNS)
    pairs = [(2**63 - 1, 5), (7, 2**63 - 1), (-2**63, 6), (2**63, 5), (8, 2**63)]
    rows = [(k, f"INSERT INTO `slot_monitor` ({names}) VALUES ({a}, '20250101', 'p', 'n', '1', '2%', '3', '4', '5', {b});")
            for k, (a, b) in enumerate(pairs)]
    lines = spark.createDataFrame(rows, "line_no long, line string")
    assert sorted((r.line_no, r.id, r.create_time) for r in dump.dump_rows(lines).collect()) == [
        (k, *pairs[k]) for k in range(3)]
    assert sorted(r.line_no for r in dump.dump_rejects(lines).collect()) == [3, 4]


def test_numbers_of_any_size_are_readable(spark):
    rows = [("1E+40", True, False), ("123456789012345678901234%", False, True), ("n/a", False, False), ("5", True, False)]
    df = spark.createDataFrame(rows, "t string, number boolean, percent boolean")
    assert df.filter((P.is_number("t") != F.col("number")) | (P.is_percent("t") != F.col("percent"))).count() == 0
