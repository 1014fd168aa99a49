"""Taking in a corrected delivery of one month.

The correction replaces the month in the landed table, the month is cleaned from
there alone, and only its partitions of the prepared table are replaced.  Every
step replaces what it writes, so a run that was stopped is mended by running it
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.plans.analysis import ReportPaths, trip_analysis_job
from tripweave.plans.cleanup import (
    DEFAULT_END, DEFAULT_START, CleanupCounts, count_rows, parse_day_window, record_row_counts)
from tripweave.plans.incremental import MONTH_PARTITIONS, clean_month
from tripweave.sources.landing import land_trips, replace_partitions, tag_for_landing


def refresh_month(spark: SparkSession, yellow: DataFrame, green: DataFrame, month: str, landed_path: str,
                  zones_path: str, prepared_path: str, reports: ReportPaths,
                  start: str = DEFAULT_START, end: str = DEFAULT_END) -> None:
    """Replace ``month`` by the raw trips ``yellow`` and ``green`` and bring the reports up to date.

    The prepared table is partitioned by fleet and delivering month.  The row
    counts beside it are taken anew from both tables' file metadata.
    """
    parse_day_window(start, end)
    land_trips(tag_for_landing(yellow, green), landed_path, month)
    rows = clean_month(spark, landed_path, zones_path, month, start, end)
    replace_partitions(rows, prepared_path, MONTH_PARTITIONS, f"file_month={month}")
    counts = count_rows(prepared=spark.read.parquet(prepared_path),
                        **{f"raw_{fleet}": spark.read.parquet(landed_path).where(F.col("taxi_type") == fleet)
                           for fleet in ("yellow", "green")})
    record_row_counts(spark, CleanupCounts(**counts), prepared_path)
    trip_analysis_job(spark, prepared_path, reports)
