"""Year-to-date editions of the three reports, one per delivered month.

A month's trips are read once, when they arrive: their sums per report group are
kept in a small table with one partition per month.  An edition adds up the sums
of all months so far, so its cost does not grow with the trips behind it.  Sums
and editions are replaced by month, so a rerun never adds a second one and
earlier editions stay as issued.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.operators.reports import (
    destination_fares_from_stats,
    dropoff_stats_from_groups,
    groups_from_sums,
    report_sums,
    route_popularity_from_groups,
    zone_tipping_from_stats,
)
from tripweave.plans.analysis import ANALYSIS_REPORTS_SQL, REPORT_COLUMNS, stacked_reports
from tripweave.sources.landing import replace_partitions

EDITION_SCHEMA = """
as_of string, report string, dropoff_service_zone string, dropoff_borough string, dropoff_zone string,
pickup_zone string, avg_tip double, total_tippers bigint, num_rows bigint, proportion_tipped double,
avg_fare double, num_trips bigint, avg_distance double
"""


def issue_edition(trips: DataFrame, month: str, folder: str) -> None:
    """Issue the edition of ``month``, whose prepared trips are ``trips``, into ``folder``."""
    spark = trips.sparkSession
    sums = report_sums(trips)
    replace_partitions(sums.withColumn("file_month", F.lit(month)), f"{folder}/sums", ["file_month"], f"file_month={month}")
    so_far = (spark.read.schema(sums.schema.add("file_month", "string")).parquet(f"{folder}/sums")
              .where(F.col("file_month") <= month))
    groups = groups_from_sums(so_far)
    stats = dropoff_stats_from_groups(groups)
    edition = stacked_reports(zone_tipping_from_stats(stats), destination_fares_from_stats(stats),
                              route_popularity_from_groups(groups))
    replace_partitions(edition.coalesce(1).withColumn("as_of", F.lit(month)), f"{folder}/editions", ["as_of"], f"as_of={month}")


def read_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Every edition issued so far, told apart by ``as_of``."""
    return spark.read.schema(EDITION_SCHEMA).parquet(f"{folder}/editions").select("as_of", *REPORT_COLUMNS)


def _edition_sql(month: str) -> str:
    so_far = ANALYSIS_REPORTS_SQL
    for table in ("yellow_trips", "green_trips"):
        so_far = so_far.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE file_month <= '{month}')")
    return f"SELECT '{month}' AS as_of, * FROM ({so_far})"


# DuckDB statement of the twelve editions of 2022 over views of the raw tables.
YEAR_TO_DATE_REPORTS_SQL = " UNION ALL ".join(_edition_sql(f"2022-{month:02d}") for month in range(1, 13))
