"""Jobs that write: the daily report export, ingests, repairs and imports.

Every job writes into a fresh, uniquely named version folder under the root it
is given and never deletes or overwrites anything.  "Replacing" an export or a
fact table means writing a newer version; :func:`latest_version` finds the
current one.  Version names sort by time, so the newest name is the current
state even when several runs share a root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlens import session
from slotlens.functions import parsing as P
from slotlens.functions.media import MediaRules
from slotlens.operators import facts as FX
from slotlens.operators import merge as M
from slotlens.operators import report as R
from slotlens.operators import subtotals as ST
from slotlens.operators.ordering import ordinal_by
from slotlens.plans import runs as RN
from slotlens.plans.fact_store import CHANGE_SCHEMA, FactStore, item_changes
from slotlens.plans.report_files import write_report
from slotlens.plans.versions import latest_version, new_version
from slotlens.sources import dump as D
from slotlens.sources import responses as RS
from slotlens.sources import tables


# The column widths are the last part of a report export.
EXPORT_MARKER = "column_widths/_SUCCESS"


def _write_facts(facts: DataFrame, path: str) -> None:
    """Facts by day; adaptive execution splits a large day over several tasks."""
    facts.hint("rebalance", "day").write.partitionBy("day").parquet(path)


def daily_report(spark: SparkSession, folder: str, as_of=FX.DEFAULT_AS_OF) -> DataFrame:
    """Export the daily report to a new work folder and return its numbered detail lines."""
    out = daily_report_job(spark, folder, session.new_work_dir(spark, "daily_report"), as_of)
    return spark.read.parquet(f"{out['path']}/detail_lines")


def export_report(facts: DataFrame, rules: MediaRules, export_root: str, as_of=FX.DEFAULT_AS_OF) -> dict:
    """Write the detail and summary datasets and the column widths of both.

    The group table is computed once and persisted, since detail and summary
    both read it.  The numbered detail lines are written once as a table, which
    the CSV file and the widths are made from.  An empty window writes an empty detail dataset with
    its header and no summary.
    """
    rows, groups = R.window_groups(facts, rules, as_of)
    groups = groups.persist()
    try:
        target = f"{export_root.rstrip('/')}/{new_version()}"
        R.detail_from(rows, groups).write.parquet(f"{target}/detail_lines")
        detail = rows.sparkSession.read.parquet(f"{target}/detail_lines")
        summary = R.summary_from_groups(groups)
        write_report(detail, f"{target}/detail")
        has_groups = groups.limit(1).count() > 0
        if has_groups:
            write_report(summary, f"{target}/summary")
        widths = R.column_widths_of(detail, "detail")
        if has_groups:
            widths = widths.unionByName(R.column_widths_of(summary, "summary"))
        widths.write.parquet(f"{target}/column_widths")
        return {"path": target, "summary_written": has_groups}
    finally:
        groups.unpersist()


def daily_report_job(spark: SparkSession, folder: str, export_root: str, as_of=FX.DEFAULT_AS_OF) -> dict:
    """The daily reporting job over the stored tables in ``folder``."""
    facts = tables.slot_metrics(spark, folder)
    rules = MediaRules.from_table(tables.media_rules(spark, folder))
    return export_report(facts, rules, export_root, as_of)


def ingest_outputs(responses: DataFrame, facts: DataFrame, runs: DataFrame, out_root: str) -> dict:
    """Triage, validate and merge landed responses into a new fact-table version.

    Bodies are parsed once, into the ``parsed`` table that the rest reads.
    """
    version = new_version()
    paths = {k: f"{out_root.rstrip('/')}/{k}/{version}"
             for k in ("parsed", "facts", "rejects", "outcomes", "run_status")}
    RS.parse_bodies(responses).select(*RS.LABEL_COLUMNS, "items").write.parquet(paths["parsed"])
    parsed = responses.sparkSession.read.parquet(paths["parsed"])
    items = RS.items_of_parsed(parsed)
    # Identical replayed versions fold in the merge; only the quarantine needs copies dropped.
    _write_facts(M.upsert(facts, RS.valid_items(items)).select(*M.FACT_COLUMNS), paths["facts"])
    RS.rejected_items(items).dropDuplicates(["resp_seq", "item_pos"]).write.parquet(paths["rejects"])
    labelled = parsed.select(*RS.LABEL_COLUMNS).dropDuplicates(["resp_seq"])
    labelled.select("resp_seq", "run_no", "pid", "request_date", "fetched_at", "outcome", "n_items").write.parquet(
        paths["outcomes"]
    )
    RN.run_status_of(runs, labelled).write.parquet(paths["run_status"])
    return paths


def daily_ingest_job(spark: SparkSession, folder: str, out_root: str) -> dict:
    """Fold every landed response into the stored facts and write all outputs."""
    return ingest_outputs(
        tables.api_responses(spark, folder),
        tables.slot_metrics(spark, folder),
        tables.fetch_runs(spark, folder),
        out_root,
    )


def _run_frame(spark: SparkSession, folder: str, run_no):
    runs = tables.fetch_runs(spark, folder)
    if run_no is None:
        run_no = runs.agg(F.max("run_no").alias("r")).first()["r"]
    run = runs.filter(F.col("run_no") == F.lit(run_no)).select(
        "run_no", P.local_date("started_at", RN.SERVICE_UTC_OFFSET_HOURS).alias("as_of")
    ).first()
    if run is None:
        raise ValueError(f"no fetch run {run_no}")
    return run_no, run["as_of"]


# Microseconds of first-seen time numbered together by one task: one minute.
SEEN_SPAN = 60_000_000


def merged_layout(merged: DataFrame) -> DataFrame:
    """Merged facts in stored layout, with a distinct id for every row.

    Ids follow ``first_seen``; rows first seen at the same moment follow their
    day and slot.
    """
    seen = merged.withColumn("_seen", F.unix_micros("first_seen"))
    numbered = ordinal_by(seen, [], "_seen", ["_seen", "ds", "pid"], "id", span=SEEN_SPAN)
    return numbered.select("id", "ds", "pid", *FX.TEXT_COLUMNS, F.unix_seconds("last_seen").alias("create_time"))


def manual_refresh(spark: SparkSession, folder: str, run_no=None) -> DataFrame:
    """Merge one run's items, export the report and return the subtotals as of the run's local date.

    Without ``run_no`` the latest run is refreshed.  Everything is written to a
    new work folder.
    """
    run_no, as_of = _run_frame(spark, folder, run_no)
    paths = manual_refresh_job(spark, folder, session.new_work_dir(spark, "manual_refresh"), run_no)
    rules = MediaRules.from_table(tables.media_rules(spark, folder))
    return ST.media_subtotals(merged_layout(read_facts(spark, paths["facts"], M.FACT_SCHEMA)), rules, as_of)


def daily_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily ingest into a new work folder and return the fact table it wrote."""
    paths = daily_ingest_job(spark, folder, session.new_work_dir(spark, "daily_ingest"))
    return read_facts(spark, paths["facts"], M.FACT_SCHEMA)


def append_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the appending ingest into a new work folder and return the rows it wrote."""
    paths = append_ingest_job(spark, folder, session.new_work_dir(spark, "append_ingest"))
    return read_facts(spark, paths["facts"], f"{M.APPENDED_SCHEMA}, day date").drop("day")


def fact_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Run the repair into a new work folder and return the fact table it wrote."""
    paths = fact_repair_job(spark, folder, session.new_work_dir(spark, "fact_repair"))
    return read_facts(spark, paths["facts"], FX.REPAIRED_SCHEMA)


def dump_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the dump into a new work folder and return the fact table it wrote."""
    paths = dump_import_job(spark, folder, session.new_work_dir(spark, "dump_import"))
    return read_facts(spark, paths["facts"], M.FACT_SCHEMA)


def read_facts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A fact table written by day.

    A table without rows has no file to tell its columns, so ``schema`` names them.
    Days come from folder names.
    """
    columns = spark.createDataFrame([], schema).columns
    return spark.read.schema(schema).parquet(path).select(*columns)


def incremental_ingest_job(responses: DataFrame, store: FactStore, out_root: str) -> dict:
    """Fold landed responses into the days of ``store`` that they touch.

    Bodies are parsed once.  The quarantine and each run's effect on every day are
    written beside; the effects compare with the facts before the merge.
    """
    version = new_version()
    paths = {k: f"{out_root.rstrip('/')}/{k}/{version}" for k in ("items", "rejects", "changes")}
    items = RS.flatten_items(responses)
    RS.with_reject_reason(items).write.parquet(paths["items"])
    landed = store.spark.read.parquet(paths["items"])
    RS.rejected_items(landed).write.parquet(paths["rejects"])
    valid = RS.valid_items(landed)
    days = [r.day for r in valid.select("day").distinct().collect()]
    item_changes(store.states(days), valid).write.parquet(paths["changes"])
    paths["days"] = store.merge(M.incoming_versions(valid))
    return paths


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest landed responses into a store of the facts and return what each run did per day.

    The store is made from the stored rows in a new work folder.
    """
    root = session.new_work_dir(spark, "incremental_ingest")
    store = FactStore(spark, f"{root}/store")
    store.merge(M.stored_versions(tables.slot_metrics(spark, folder)))
    paths = incremental_ingest_job(tables.api_responses(spark, folder), store, root)
    return spark.read.schema(CHANGE_SCHEMA).parquet(paths["changes"])


def manual_refresh_job(spark: SparkSession, folder: str, out_root: str, run_no=None) -> dict:
    """Ingest one run, write the merged facts and its status, then export the report."""
    run_no, as_of = _run_frame(spark, folder, run_no)
    responses = tables.api_responses(spark, folder).filter(F.col("run_no") == F.lit(run_no))
    runs = tables.fetch_runs(spark, folder).filter(F.col("run_no") == F.lit(run_no))
    paths = ingest_outputs(responses, tables.slot_metrics(spark, folder), runs, out_root)
    merged = read_facts(spark, paths["facts"], M.FACT_SCHEMA)
    rules = MediaRules.from_table(tables.media_rules(spark, folder))
    paths["report"] = export_report(merged_layout(merged), rules, f"{out_root}/report", as_of)["path"]
    return paths


def append_ingest_job(spark: SparkSession, folder: str, out_root: str) -> dict:
    """Append valid items to the fact table (new version) and quarantine the rest."""
    items = RS.flatten_items(tables.api_responses(spark, folder))
    appended = M.append(tables.slot_metrics(spark, folder), RS.valid_items(items))
    version = new_version()
    paths = {k: f"{out_root.rstrip('/')}/{k}/{version}" for k in ("facts", "rejects")}
    _write_facts(appended.withColumn("day", P.slot_day("ds")), paths["facts"])
    RS.rejected_items(items).write.parquet(paths["rejects"])
    return paths


def fact_repair_job(spark: SparkSession, folder: str, out_root: str) -> dict:
    """Rewrite the append-mode table as one row per key; quarantine malformed days."""
    facts = tables.slot_metrics(spark, folder)
    version = new_version()
    paths = {k: f"{out_root.rstrip('/')}/{k}/{version}" for k in ("facts", "invalid_ds")}
    _write_facts(FX.fact_repair(facts), paths["facts"])
    FX.invalid_ds_rows(facts).write.parquet(paths["invalid_ds"])
    return paths


def dump_import_job(spark: SparkSession, folder: str, out_root: str) -> dict:
    """Load the dump into a day-partitioned fact table; quarantine broken INSERT lines."""
    lines = tables.read_table(spark, folder, "sql_dump")
    version = new_version()
    paths = {k: f"{out_root.rstrip('/')}/{k}/{version}" for k in ("facts", "rejects")}
    _write_facts(D.dump_import(lines), paths["facts"])
    D.dump_rejects(lines).write.parquet(paths["rejects"])
    return paths
