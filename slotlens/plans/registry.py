"""Name -> query function, for command-line runs and tests.

Every function takes ``(spark, folder)`` where ``folder`` holds the stored
tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from slotlens.plans import archive, dumps, ingest, jobs, report_files, runs

QUERIES = {
    "fact_repair": jobs.fact_repair,
    "daily_report": jobs.daily_report,
    "manual_refresh": jobs.manual_refresh,
}


QUERIES.update({
    "response_outcomes": ingest.response_outcomes,
    "flatten_items": ingest.flatten_items,
    "valid_items": ingest.valid_items,
    "rejected_items": ingest.rejected_items,
    "daily_ingest": jobs.daily_ingest,
    "append_ingest": jobs.append_ingest,
    "item_request_mismatch": ingest.item_request_mismatch,
    "ingested_media_subtotals": ingest.ingested_media_subtotals,
    "restatement_alerts": ingest.restatement_alerts,
    "run_status": runs.run_status,
    "recent_runs": runs.recent_runs,
    "login_outage_runs": runs.login_outage_runs,
    "account_daily_coverage": runs.account_daily_coverage,
    "setting_changes": runs.setting_changes,
    "effective_days_back": runs.effective_days_back,
    "request_plan": runs.request_plan,
    "response_reconciliation": runs.response_reconciliation,
    "parse_slot_lists": runs.parse_slot_lists,
    "recipient_lists": runs.recipient_lists,
    "current_recipients": runs.current_recipients,
    "slot_list_changes": runs.slot_list_changes,
    "slot_config_mismatch": runs.slot_config_mismatch,
    "slot_coverage_gaps": runs.slot_coverage_gaps,
    "backfill_plan": runs.backfill_plan,
})


QUERIES.update({
    "dump_rows": dumps.dump_rows,
    "dump_rejects": dumps.dump_rejects,
    "dump_import": jobs.dump_import,
    "dump_vs_store_diff": dumps.dump_vs_store_diff,
})

QUERIES.update({
    "incremental_ingest": jobs.incremental_ingest,
    "report_archive": archive.report_archive,
    "account_reports": archive.account_reports,
    "slot_daily_detail_export": report_files.slot_daily_detail_export,
    "dump_export": report_files.dump_export,
    "failed_requests": runs.failed_requests,
    "response_latency": runs.response_latency,
})
