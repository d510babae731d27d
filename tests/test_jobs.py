"""Write jobs: exports with headers and versions, fact tables partitioned by day."""

import datetime as dt
import os

from stored_tables import sf_dir
from slotlens.plans import dumps, ingest, jobs


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_empty_window_writes_no_summary(spark, scratch_dir):
    out = jobs.daily_report_job(spark, sf_dir("0.001"), os.path.join(scratch_dir, "e"), as_of=dt.date(2031, 1, 1))
    assert out["summary_written"] is False
    assert not os.path.exists(f"{out['path']}/summary")
    assert os.path.isdir(f"{out['path']}/detail")


def test_ingest_job_outputs_match_queries(spark, scratch_dir):
    folder = sf_dir("0.001")
    paths = jobs.daily_ingest_job(spark, folder, os.path.join(scratch_dir, "ingest"))
    facts = spark.read.parquet(paths["facts"])
    assert "day" in facts.columns
    assert any(name.startswith("day=") for name in os.listdir(paths["facts"]))
    want = ingest.daily_ingest(spark, folder)
    assert rows(facts.select(*want.columns)) == rows(want)
    assert spark.read.parquet(paths["rejects"]).count() == ingest.rejected_items(spark, folder).count()
    assert spark.read.parquet(paths["run_status"]).count() == spark.read.parquet(
        os.path.join(folder, "fetch_runs.parquet")).count()


def test_manual_refresh_job(spark, scratch_dir):
    folder = sf_dir("0.001")
    paths = jobs.manual_refresh_job(spark, folder, os.path.join(scratch_dir, "manual"))
    lines = spark.read.parquet(f"{paths['report']}/detail_lines")
    numbers = sorted(r.row_no for r in lines.select("row_no").collect())
    assert numbers == list(range(1, len(numbers) + 1))
    assert jobs.manual_refresh(spark, folder).count() > 0


def test_rows_first_seen_together_get_distinct_ids(spark):
    # Facts made up for the test.
    seen = dt.datetime(2025, 5, 1, 12)
    facts = spark.createDataFrame(
        [(f"2025040{d}", f"p{k}", "n", "1", "1%", "1", "1", "1", seen, seen) for d in (2, 1) for k in range(3)],
        "ds string, pid string, adzone_name string, request_pv string, active_ratio string, effect_pv string, "
        "click_cnt string, est_revenue string, first_seen timestamp, last_seen timestamp")
    ids = [(r.ds, r.pid) for r in jobs.merged_layout(facts).orderBy("id").collect()]
    assert ids == sorted(ids) and jobs.merged_layout(facts).select("id").distinct().count() == 6
