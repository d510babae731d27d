"""Reading stored texts: numbers, percents, ratios, days and media rules."""

import decimal
import random

from pyspark.sql import functions as F

from slotlens.functions import parsing as P
from slotlens.functions.media import MediaRules


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_percent_rules(spark):
    got = one_col(spark, ["83.85%", ".5%", "5.%", "%5", "5%%", "12.5%%", "0.00%"], P.percent_value)
    assert got == [decimal.Decimal(x) for x in ("83.85", "0.5", "5", "5", "5", "12.5", "0")]
    bad = ["-5.00%", "1e2%", "1.2.3%", "%", "5", "", " 45.00%", "83.85", "nan%", "5%\n", None]
    assert one_col(spark, bad, P.percent_value) == [None] * len(bad)


def test_number_rules(spark):
    got = one_col(spark, ["1e3", "1.5", "1,000", "NaN", "", "n/a", "1.234568E+09", "-7", ".5", "5."],
                  P.exact_number)
    assert got == [decimal.Decimal("1000"), decimal.Decimal("1.5"), None, None, None, None,
                   decimal.Decimal("1234568000"), decimal.Decimal("-7"), decimal.Decimal("0.5"),
                   decimal.Decimal("5")]
    assert one_col(spark, ["1.9", "-1.9", "99999999999999999999"], P.count_value) == [1, -1, None]


def test_ratio_percent_matches_python_formatting(spark):
    rnd = random.Random(5)
    values = [f"{rnd.random() * 2 - 0.5:.{rnd.randint(1, 6)}f}" for _ in range(3000)]
    values += ["0.8385", "0.125", "1.5", "0.005", "-0.1", " 0.25 ", "1e-3"]
    got = one_col(spark, values, P.ratio_to_percent)
    assert got == ["%.2f%%" % (float(v) * 100) for v in values]
    assert one_col(spark, [None, ""], P.ratio_to_percent) == ["0.00%", "0.00%"]


def test_ratio_validity(spark):
    ok = [None, "", "0.5", " 1.25 ", "-0.1", "1e-3"]
    bad = ["NaN", "inf", "n/a", "1e999", "0.5%", "1,5"]
    assert all(one_col(spark, ok, P.ratio_is_valid))
    assert not any(one_col(spark, bad, P.ratio_is_valid))


def test_slot_day(spark):
    got = one_col(spark, ["20250101", "20250231", "2025-05-11", "2025051", "20240229", None], P.slot_day)
    assert [str(x) if x else None for x in got] == ["2025-01-01", None, None, None, "2024-02-29", None]


def test_media_rules_follow_rule_order(spark):
    rules = MediaRules.default()
    names = ["美数_佳投", "有境_a", None, "", "plain", "快友 新数", " 浩睿 "]
    assert one_col(spark, names, rules.media) == ["佳投", "有境", "未知", "其他", "其他", "新数", "浩睿"]
    assert one_col(spark, names, rules.keyword_count) == [2, 1, 0, 0, 0, 2, 1]
    assert one_col(spark, names, rules.leftmost)[0] == "美数"


def test_large_ratios_show_the_exact_digits_of_their_double(spark):
    rng = random.Random(2)
    texts = ["1e21", "-1e21", "1e11", "1234567890123.45625", "9007199254740993", "92233720368547758.07", "0.8385", "1e34"]
    texts += [repr(rng.uniform(-1, 1) * 10 ** rng.randint(9, 34)) for _ in range(400)]
    texts += [repr(10**12 + rng.randrange(10**6) / 64) for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for t, shown in df.select("t", P.ratio_to_percent("t")).collect():
        assert shown == f"{float(t) * 100:.2f}%", t
