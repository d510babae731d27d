"""Command line: run one query and write its rows, or run a write job.

    python -m slotlens query media_subtotals /data/tables /out/media_subtotals
    python -m slotlens report /data/tables /exports/daily --as-of 2025-05-01
    python -m slotlens ingest /data/tables /warehouse/ingest
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from slotlens import session
from slotlens.plans import jobs
from slotlens.plans.registry import QUERIES


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="slotlens")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one query and write its rows as Parquet")
    q.add_argument("name", choices=sorted(QUERIES))
    q.add_argument("folder", help="folder holding the stored tables")
    q.add_argument("out", help="new folder for the result")
    r = sub.add_parser("report", help="export the daily detail and summary report")
    r.add_argument("folder")
    r.add_argument("export_root")
    r.add_argument("--as-of", default=None)
    i = sub.add_parser("ingest", help="fold landed responses into a new fact-table version")
    i.add_argument("folder")
    i.add_argument("out_root")
    args = parser.parse_args(argv)

    spark = session.configure(SparkSession.builder.appName("slotlens").getOrCreate())
    if args.command == "query":
        QUERIES[args.name](spark, args.folder).write.parquet(args.out)
        result = {"written": args.out}
    elif args.command == "report":
        kwargs = {"as_of": args.as_of} if args.as_of else {}
        result = jobs.daily_report_job(spark, args.folder, args.export_root, **kwargs)
    else:
        result = jobs.daily_ingest_job(spark, args.folder, args.out_root)
    print(json.dumps(result))


if __name__ == "__main__":
    main()
