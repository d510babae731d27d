"""Dump reading round trip, and the laws of the keyed merge."""

from pyspark.sql import functions as F

from slotlens.operators import facts as FX
from slotlens.operators import merge as M
from slotlens.sources import dump as D

COLUMNS = "`id`, `ds`, `pid`, `adzone_name`, `request_pv`, `active_ratio`, `effect_pv`, `click_cnt`, `est_revenue`, `create_time`"


def quote(v):
    if v is None:
        return "NULL"
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"


def insert(row):
    values = [str(row[0])] + [quote(v) for v in row[1:-1]] + [str(row[-1])]
    return f"INSERT INTO `slot_monitor` ({COLUMNS}) VALUES ({', '.join(values)});"


# Rows made up for the test, with commas, parentheses, quotes and backslashes in names.
ROWS = [
    (1, "20250101", "p1", "美数_开屏, 二号位 (新)", "34761520", "84.67%", "43493", "676", "172.5", 1735792950),
    (2, "20250101", "p2", "有境 'A' 位", "4", "80.83%", "1", "5", None, 1735792174),
    (3, "20250102", "p3", "快友\\n测试", "1", "", "", "", "1.0", 1735793249),
    (4, "20250102", "p4", None, "", "0.00%", "", "n/a", "", 1735793250),
    (5, "20250101", "p1", "美数_开屏, 二号位 (新)", "9", "1.00%", "1", "1", "2.5", 1735800000),
]


def test_insert_lines_round_trip(spark):
    lines = ["/* header */", "SET NAMES utf8mb4;", "BEGIN;"] + [insert(r) for r in ROWS] + [
        insert(ROWS[0])[:60], "COMMIT;"]
    df = spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no bigint, line string")
    got = sorted(tuple(r)[1:] for r in D.dump_rows(df).collect())
    assert got == sorted(ROWS)
    rejects = D.dump_rejects(df).collect()
    assert [r.line_no for r in rejects] == [len(lines) - 1]
    imported = {(r.ds, r.pid): r for r in D.dump_import(df).collect()}
    assert len(imported) == 4
    assert imported[("20250101", "p1")].request_pv == "9"


def stored(spark, rows):
    return spark.createDataFrame(rows, "id bigint, ds string, pid string, adzone_name string, request_pv string, "
                                       "active_ratio string, effect_pv string, click_cnt string, "
                                       "est_revenue string, create_time bigint")


def items(spark, rows):
    return spark.createDataFrame(rows, "resp_seq bigint, item_pos int, ds string, pid string, adzone_name string, "
                                       "request_pv string, active_ratio string, effect_pv string, "
                                       "click_cnt string, est_revenue string").withColumn(
        "fetched_at", F.timestamp_seconds(F.col("resp_seq") + 1_800_000_000))


def test_newer_null_wins_and_first_seen_stays(spark):
    base = stored(spark, [(1, "20250101", "p", "n", "1", "1.00%", "1", "1", "1", 100)])
    new = items(spark, [(5, 0, "20250101", "p", "n", "2", "2.00%", "2", None, "2")])
    row = M.upsert(base, new).collect()[0]
    assert row.click_cnt is None and row.request_pv == "2"
    assert row.first_seen.timestamp() == 100


def test_ingest_twice_changes_nothing(spark):
    base = stored(spark, [(1, "20250101", "p", "n", "1", "1.00%", "1", "1", "1", 100),
                          (2, "2025-01-01", "q", "n", "1", "1.00%", "1", "1", "1", 100)])
    new = items(spark, [(5, 0, "20250101", "p", "m", "2", "2.00%", "2", "2", "2"),
                        (6, 0, "20250102", "p", "m", "3", "2.00%", "2", "2", "2")])
    once = M.upsert(base, new)
    twice = M.upsert(base, new.unionByName(new))
    cols = ["ds", "pid", *FX.TEXT_COLUMNS]
    assert sorted(map(tuple, once.select(cols).collect())) == sorted(map(tuple, twice.select(cols).collect()))
    assert once.count() == 2


def test_repair_law_without_repeated_keys(spark):
    rows = [(i, f"202501{i:02d}", "p", f"n{i}", str(i), "1.00%", "1", "1", "1", 100 + i) for i in range(1, 9)]
    repaired = FX.fact_repair(stored(spark, rows))
    got = sorted((r.ds, r.adzone_name, r.request_pv, r.versions) for r in repaired.collect())
    assert got == sorted((r[1], r[3], r[4], 1) for r in rows)
