"""Sums and means of stored texts are exact: truncation and rounding come last."""

from decimal import ROUND_HALF_UP, Decimal

import random

from pyspark.sql import functions as F

from slotlens.functions.media import MediaRules
from slotlens.operators import subtotals as ST

SCHEMA = ("id long, day string, adzone_name string, request_pv string, active_ratio string, effect_pv string, "
          "click_cnt string, est_revenue string")


def totals(spark, rows):
    """Subtotals of made-up rows, given as (day, the five measures)."""
    data = [(k, day, "n", *measures) for k, (day, *measures) in enumerate(rows)]
    return {r.day: r for r in ST.subtotals(spark.createDataFrame(data, SCHEMA), MediaRules([])).collect()}


def test_long_fractions_never_round_up_to_the_next_number(spark):
    found = totals(spark, [
        ("a", "1.9999999", "12.3449999999%", "0.99999999999999999999", "-1.9999999", "0.0000004"),
        ("b", "1.9999999", "12.345%", "1E+10", "3", "0.0000004"), ("b", "0.0000001", None, "1.5e0", "-0.0000001", "0.0000004"),
        ("c", "9223372036854775807", "0.00%", "n/a", "", "1.10"), ("d", "5", "bad", "-5", "x", None),
    ])
    assert (found["a"].requests, found["a"].impressions, found["a"].clicks) == (1, 0, -1)
    assert found["a"].rate == Decimal("12.34") and found["b"].rate == Decimal("12.35") and found["d"].rate is None
    assert (found["b"].requests, found["b"].impressions, found["b"].clicks) == (2, 10_000_000_001, 2)
    assert found["a"].revenue == 0 and found["b"].revenue == Decimal("0.000001") and found["c"].revenue == Decimal("1.1")
    assert found["c"].requests == 2**63 - 1 and found["d"].impressions == -5


def test_sums_equal_exact_arithmetic(spark):
    rng = random.Random(1)

    def number():
        return f"{rng.choice(['', '-', '+'])}{rng.randint(0, 30)}.{'9' * rng.randint(0, 9)}{rng.randint(0, 10 ** rng.randint(1, 8))}"

    rows = [(str(k % 40), number(), f"{rng.randint(0, 99)}.{rng.choice([5, 4, 49999999, 25, 35])}{'0' * rng.randint(0, 4)}%", number(), "1", number())
            for k in range(200)]
    for day, found in totals(spark, rows).items():
        own = [r for r in rows if r[0] == day]
        assert found.requests == int(sum(Decimal(r[1]) for r in own))
        assert found.impressions == int(sum(Decimal(r[3]) for r in own))
        assert found.rate == (sum(Decimal(r[2][:-1]) for r in own) / len(own)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert abs(found.revenue - sum(Decimal(r[5]) for r in own)) <= Decimal("0.0000005")


def test_partial_sums_can_be_summed_again(spark):
    rows = [(k, str(k % 3), "n", "0.9999999", "1.9999999%", "1", "1", "1") for k in range(60)]
    parts = spark.createDataFrame(rows, SCHEMA).groupBy("day", (F.col("id") % 7).alias("part")).agg(*ST.measure_aggregates())
    for r in ST.finish(parts.groupBy("day").agg(*ST.merge_partials())).collect():
        assert (r.rows, r.requests, r.rate) == (20, 19, Decimal("2.00"))
