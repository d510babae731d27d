"""The incremental ingest: same facts as the whole one, other days' files untouched."""

import os
from collections import Counter

from pyspark.sql import functions as F

from slotlens.operators import merge as M
from slotlens.plans import ingest, jobs
from slotlens.plans.fact_store import FactStore
from slotlens.sources import tables
from stored_tables import data_root, sf_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def files(root):
    """Every data file with its time and size."""
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if name.startswith("part-"):
                path = os.path.join(folder, name)
                found[path] = (os.stat(path).st_mtime_ns, os.path.getsize(path))
    return found


def test_facts_equal_the_whole_ingest_in_any_split(spark, scratch_dir):
    for folder, parts in ((sf_dir("0.001"), 3), (os.path.join(data_root(), "odd"), 2)):
        store = FactStore(spark, os.path.join(scratch_dir, os.path.basename(folder)))
        store.merge(M.stored_versions(tables.slot_metrics(spark, folder)))
        responses = tables.api_responses(spark, folder)
        total = Counter()
        for part in range(parts):
            batch = responses.filter(F.floor(F.col("resp_seq") / 40) % parts == part)
            paths = jobs.incremental_ingest_job(batch, store, scratch_dir)
            for r in spark.read.parquet(paths["changes"]).collect():
                total.update(items=r["items"], split=r.inserted + r.changed + r.unchanged, inserted=r.inserted)
        want = ingest.daily_ingest(spark, folder)
        assert store.facts().dtypes == want.dtypes and rows(store.facts()) == rows(want)
        stored = M.merge_versions(M.stored_versions(tables.slot_metrics(spark, folder)))
        assert total["inserted"] == want.count() - stored.count() and total["items"] == total["split"]

        again = spark.read.parquet(jobs.incremental_ingest_job(responses, store, scratch_dir)["changes"])
        assert again.filter("inserted + changed > 0").isEmpty() and rows(store.facts()) == rows(want)


def test_files_of_other_days_stay(spark, scratch_dir):
    folder = sf_dir("0.001")
    store = FactStore(spark, os.path.join(scratch_dir, "store"))
    store.merge(M.stored_versions(tables.slot_metrics(spark, folder)))
    before, held = files(store.root), store.manifest()
    run = tables.api_responses(spark, folder).filter("run_no = 7 or run_no = 20")
    days = jobs.incremental_ingest_job(run, store, scratch_dir)["days"]
    after = files(store.root)
    assert days and len(days) < len(held)
    assert {path: after[path] for path in before} == before
    new = {path for path in after.keys() - before.keys() if "/facts/" in path}
    assert {path.split("day=")[1][:10] for path in new} == {str(d) for d in days}
    assert {d for d, version in store.manifest().items() if version != held.get(d)} == set(days)


def test_effects_of_items_follow_their_arrival(spark, scratch_dir):
    # Facts and items made up for the test.
    texts = "adzone_name string, request_pv string, active_ratio string, effect_pv string, click_cnt string, est_revenue string"
    stored = spark.createDataFrame([(1, "20250401", "a", "n", "1", "1%", None, "1", "1", 50)],
                                   f"id long, ds string, pid string, {texts}, create_time long")
    columns = f"run_no long, resp_seq long, item_pos int, ds string, pid string, {texts}, fetched_at timestamp"

    def items(*found):
        df = spark.createDataFrame([(run, seq, 0, "20250401", pid, "n", "1", "1%", None, "1", revenue, None)
                                    for run, seq, pid, revenue in found], columns)
        return df.withColumns({"fetched_at": F.timestamp_seconds(F.col("resp_seq")), "day": F.to_date("ds", "yyyyMMdd")})

    from slotlens.plans.fact_store import item_changes

    store = FactStore(spark, os.path.join(scratch_dir, "s"))
    store.merge(M.stored_versions(stored))
    batch = items((1, 5, "a", "1"), (1, 6, "a", "2"), (2, 7, "a", "2"), (2, 8, "b", None), (3, 9, "b", None), (3, 10, "b", "3"))
    found = {r.run_no: tuple(r)[2:] for r in item_changes(store.states(), batch).collect()}
    assert found == {1: (2, 0, 1, 1), 2: (2, 1, 0, 1), 3: (2, 0, 1, 1)}
    store.merge(M.incoming_versions(batch))
    late = items((4, 2, "a", "9"), (4, 10, "b", "3"), (4, 11, "b", "4"))
    assert [tuple(r)[2:] for r in item_changes(store.states(), late).collect()] == [(3, 0, 1, 2)]


def test_ingests_without_rows(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    for name in ("slot_metrics", "api_responses", "fetch_runs", "media_rules", "sql_dump"):
        tables.read_table(spark, sf_dir("0.001"), name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    for query, want in ((jobs.daily_ingest, ingest.daily_ingest), (jobs.append_ingest, ingest.append_ingest)):
        assert query(spark, folder).dtypes == want(spark, folder).dtypes and query(spark, folder).count() == 0
    for query in (jobs.fact_repair, jobs.dump_import, jobs.incremental_ingest):
        assert query(spark, folder).count() == 0
