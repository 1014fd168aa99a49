"""Command line for the two batch jobs.

    spark-submit --py-files tripweave.zip tripweave/__main__.py cleanup \
        --yellow Y --green G --zones Z --start 2022-01-01 --end 2022-12-31 --output OUT
    spark-submit --py-files tripweave.zip tripweave/__main__.py analysis \
        --prepared OUT --reports REPORTS

Locally, ``python -m tripweave cleanup ...`` does the same.  The session
comes from ``spark-submit`` (master, memory, checkpoint folder); the jobs
never change its settings.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys

from pyspark.sql import SparkSession

from tripweave.plans.analysis import ReportPaths, trip_analysis_job
from tripweave.plans.cleanup import DEFAULT_END, DEFAULT_START, trip_cleanup_job
from tripweave.sources.layout import TripTables


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripweave", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)
    clean = jobs.add_parser("cleanup", help="write the prepared trip table")
    clean.add_argument("--yellow", required=True, nargs="+", help="street-hail fleet trip files or folders")
    clean.add_argument("--green", required=True, nargs="+", help="outer-area fleet trip files or folders")
    clean.add_argument("--nested", action="store_true", help="also read trip files in sub-folders, such as one per year")
    clean.add_argument("--zones", required=True, help="zone lookup (.csv or Parquet)")
    clean.add_argument("--start", default=DEFAULT_START, help="first day of the window, YYYY-MM-DD")
    clean.add_argument("--end", default=DEFAULT_END, help="last day of the window, YYYY-MM-DD")
    clean.add_argument("--output", required=True, help="folder of the prepared table (replaced)")
    report = jobs.add_parser("analysis", help="write the tipping, fare and route reports")
    report.add_argument("--prepared", required=True, help="folder of the prepared table")
    report.add_argument("--reports", required=True, help="folder receiving the three reports")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"tripweave-{args.job}").getOrCreate()
    if args.job == "cleanup":
        counts = trip_cleanup_job(spark, TripTables(args.yellow, args.green, args.zones, args.nested),
                                  args.output, args.start, args.end)
        print(json.dumps(counts.__dict__))
    else:
        rows = trip_analysis_job(spark, args.prepared, ReportPaths.under(args.reports))
        print(json.dumps({"input_rows": rows}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
