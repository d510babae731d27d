"""Range-cut ordering helpers agree with plain per-group windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from slotlens.operators.ordering import neighbour_value, ordinal_within, running_total


def frame(spark):
    rnd = random.Random(3)
    ids = rnd.sample(range(1, 5000), 600)
    rows = [(rnd.choice("aab"), i, rnd.choice(["x", "y", None]), rnd.randint(0, 1)) for i in ids]
    return spark.createDataFrame(rows, "g string, id bigint, v string, flag int")


def test_ordinal_within_small_ranges(spark):
    df = frame(spark)
    got = ordinal_within(df, ["g"], "id", span=7).select("id", "ordinal")
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy("id")).alias("ordinal"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_neighbours_small_ranges(spark):
    df = frame(spark)
    w = Window.partitionBy("g").orderBy("id")
    prev = neighbour_value(df, ["g"], "id", ["v"], "previous", span=11).select("id", "prev_v", "prev_exists")
    want = df.select("id", F.lag("v").over(w).alias("prev_v"), F.lag("id").over(w).isNotNull().alias("e"))
    assert sorted(map(tuple, prev.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    nxt = neighbour_value(df, ["g"], "id", ["v"], "next", span=13).select("id", "next_v", "next_exists")
    want = df.select("id", F.lead("v").over(w).alias("next_v"), F.lead("id").over(w).isNotNull().alias("e"))
    assert sorted(map(tuple, nxt.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_running_total_small_ranges(spark):
    df = frame(spark)
    got = running_total(df, ["g"], "id", "flag", "total", span=5).select("id", "total")
    w = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.sum("flag").over(w).alias("total"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def timed_frame(spark):
    rnd = random.Random(9)
    rows = []
    for k in range(500):
        g = rnd.choice("xxy")
        t = rnd.randint(0, 400)
        v = rnd.choice([None, None, rnd.randint(1, 9)])
        rows.append((g, t, k, v))
    return spark.createDataFrame(rows, "g string, t bigint, k bigint, v int")


def test_carry_forward_small_ranges(spark):
    from slotlens.operators.ordering import carry_forward

    df = timed_frame(spark)
    got = carry_forward(df, ["g"], "t", ["t", "k"], "v", "last_v", span=17).select("k", "last_v")
    w = Window.partitionBy("g").orderBy("t", "k").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("k", F.last("v", ignorenulls=True).over(w).alias("last_v"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_ordinal_by_small_ranges(spark):
    from slotlens.operators.ordering import ordinal_by

    df = timed_frame(spark)
    got = ordinal_by(df, ["g"], "t", ["t", "k"], "n", span=13).select("k", "n")
    want = df.select("k", F.row_number().over(Window.partitionBy("g").orderBy("t", "k")).alias("n"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
