"""The detail and summary report on a small hand-made window."""

import datetime as dt

from pyspark.sql import functions as F

from slotlens.functions.media import MediaRules
from slotlens.operators import report as R

AS_OF = dt.date(2024, 1, 31)
ROWS = [
    (1, "20240102", "p1", "有境_a", "3000000000", "80.00%", "100", "10", "1.10"),
    (2, "20240102", "p2", "美数_佳投_b", "5", "82.12%", "", "1", "2.2"),
    (3, "20240102", "p3", "有境_c", "n/a", "84.25%", "50", None, "0.05"),
    (4, "20240101", "p4", None, None, "", None, None, None),
    (5, "20240101", "p5", "", "1.6", "-5.00%", "1", "1", "1"),
    (6, "20240101", "p6", "plain", "1.6", ".5%", "1", "1", "1"),
    (7, "20231231", "p1", "有境_a", "9", "9.00%", "9", "9", "9"),
]
SCHEMA = ("id bigint, ds string, pid string, adzone_name string, request_pv string, active_ratio string, "
          "effect_pv string, click_cnt string, est_revenue string")


def facts(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumn("create_time", F.lit(0).cast("bigint"))


def test_detail_report_order_and_texts(spark):
    detail = R.detail_report(facts(spark), MediaRules.default(), AS_OF).orderBy("row_no").collect()
    assert [r.row_no for r in detail] == list(range(1, 13))
    kinds = [(r.row_kind, r.pid) for r in detail]
    assert kinds == [
        ("detail", "p1"), ("detail", "p3"), ("subtotal", "统计总数"), ("detail", "p2"),
        ("subtotal", "统计总数"), ("separator", ""), ("detail", "p4"), ("subtotal", "统计总数"),
        ("detail", "p5"), ("detail", "p6"), ("subtotal", "统计总数"), ("separator", ""),
    ]
    assert detail[0].report_date == "2024/01/02"
    assert detail[6].adzone_name is None


def test_summary_rows(spark):
    summary = R.summary_report(facts(spark), MediaRules.default(), AS_OF).orderBy("row_no").collect()
    got = [tuple(r)[1:] for r in summary]
    assert got == [
        ("2024/01/02", "统计总数", "有境", "3000000000", "82.13%", "150", "10", "1.15"),
        ("2024/01/02", "统计总数", "佳投", "5", "82.12%", "0", "1", "2.2"),
        ("2024/01/01", "统计总数", "未知", "0", "nan%", "0", "0", "0.0"),
        ("2024/01/01", "统计总数", "其他", "3", "0.50%", "2", "2", "2.0"),
    ]


def test_empty_window_gives_no_rows_with_full_schema(spark):
    empty = R.detail_report(facts(spark), MediaRules.default(), dt.date(2030, 1, 1))
    assert empty.count() == 0
    assert empty.columns == list(R.DETAIL_COLUMNS)
    widths = R.column_widths(facts(spark), MediaRules.default(), dt.date(2030, 1, 1)).orderBy("col_pos").collect()
    assert [(r.sheet, r.width) for r in widths] == [("detail", w) for w in R.WIDTH_FLOORS]


def test_column_widths(spark):
    widths = {(r.sheet, r.col_pos): r.width
              for r in R.column_widths(facts(spark), MediaRules.default(), AS_OF).collect()}
    assert widths[("detail", 1)] == 12
    assert widths[("summary", 3)] == 30
    assert len(widths) == 16


def test_report_rows_count_law(spark):
    # rows + groups + days
    detail = R.detail_report(facts(spark), MediaRules.default(), AS_OF)
    assert detail.count() == 6 + 4 + 2
