"""slotlens: Spark jobs for daily ad-slot metrics.

The package ingests raw reporting-endpoint responses into a day-keyed slot fact
table, audits the stored rows, and builds trailing-window detail and summary
reports with per-day, per-media-partner subtotals.  Every job is expressed with
the DataFrame API so that Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
