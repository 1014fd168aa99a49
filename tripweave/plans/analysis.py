"""The analysis job: read the prepared table and write the three grouped reports.

The tipping and fare reports share their group keys and the route report
groups by zone names; both groupings come from one scan of the prepared table
as grouping sets.  The result is small (one row per dropoff zone plus one per
route), so it is kept between the three writes.  Each report replaces its
earlier output.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.operators.reports import (
    DESTINATION_FARES_SQL,
    ROUTE_POPULARITY_SQL,
    ZONE_TIPPING_SQL,
    destination_fares_from_stats,
    dropoff_stats_from_groups,
    report_groups,
    route_popularity_from_groups,
    zone_tipping_from_stats,
)
from tripweave.plans.cleanup import over_prepared

log = logging.getLogger(__name__)

REPORT_COLUMNS = [
    "report", "dropoff_service_zone", "dropoff_borough", "dropoff_zone", "pickup_zone",
    "avg_tip", "total_tippers", "num_rows", "proportion_tipped", "avg_fare", "num_trips",
    "avg_distance",
]


@dataclass(frozen=True)
class ReportPaths:
    tips: str
    fares: str
    routes: str
    input_rows: str | None = None

    @classmethod
    def under(cls, folder: str) -> "ReportPaths":
        base = folder.rstrip("/")
        return cls(tips=f"{base}/tips", fares=f"{base}/fares", routes=f"{base}/routes",
                   input_rows=f"{base}/input_rows")


def trip_analysis_job(spark: SparkSession, prepared_path: str, out: ReportPaths) -> int:
    """Write the three reports from the prepared table; returns its row count.

    The input count reads only Parquet metadata and is also written to
    ``out.input_rows`` when that path is set.  The dropoff-zone and route
    statistics come from one scan as two grouping sets; that small result is
    persisted for the three writes and released afterwards.
    """
    prepared = spark.read.parquet(prepared_path)
    input_rows = prepared.count()
    log.info("analysis input rows: %d", input_rows)

    groups = report_groups(prepared).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = dropoff_stats_from_groups(groups)
        zone_tipping_from_stats(stats).write.mode("overwrite").parquet(out.tips)
        destination_fares_from_stats(stats).write.mode("overwrite").parquet(out.fares)
        route_popularity_from_groups(groups).write.mode("overwrite").parquet(out.routes)
    finally:
        groups.unpersist()
    if out.input_rows:
        (spark.createDataFrame([(prepared_path, input_rows)], "source string, num_rows bigint")
         .coalesce(1).write.mode("overwrite").parquet(out.input_rows))
    return input_rows


def read_reports(spark: SparkSession, out: ReportPaths) -> DataFrame:
    """The three written reports stacked with a ``report`` column; absent measures are NULL."""
    return stacked_reports(*(spark.read.parquet(path) for path in (out.tips, out.fares, out.routes)))


def stacked_reports(tips: DataFrame, fares: DataFrame, routes: DataFrame) -> DataFrame:
    """The three reports as one table with a ``report`` column."""
    parts = [frame.withColumn("report", F.lit(name))
             for name, frame in (("tips", tips), ("fares", fares), ("routes", routes))]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True) \
                      .unionByName(parts[2], allowMissingColumns=True)
    return stacked.select(*REPORT_COLUMNS)


def _stacked_reports_sql() -> str:
    return over_prepared(f"""
SELECT 'tips' AS report, dropoff_service_zone, dropoff_borough, dropoff_zone, CAST(NULL AS VARCHAR) AS pickup_zone,
       avg_tip, total_tippers, num_rows, proportion_tipped, CAST(NULL AS DOUBLE) AS avg_fare,
       CAST(NULL AS BIGINT) AS num_trips, CAST(NULL AS DOUBLE) AS avg_distance
FROM ({ZONE_TIPPING_SQL})
UNION ALL
SELECT 'fares', dropoff_service_zone, dropoff_borough, dropoff_zone, NULL, NULL, NULL, NULL, NULL,
       avg_fare, num_trips, NULL
FROM ({DESTINATION_FARES_SQL})
UNION ALL
SELECT 'routes', NULL, NULL, dropoff_zone, pickup_zone, avg_tip, NULL, NULL, NULL, avg_fare, num_trips,
       avg_distance
FROM ({ROUTE_POPULARITY_SQL})
""")


# DuckDB statement of the three reports stacked, over views of the raw tables.
ANALYSIS_REPORTS_SQL = _stacked_reports_sql()
