"""Month-by-month runs of the cleanup that survive stops and late-arriving rows.

Months are read from the landed table, one partition each.

``incremental_cleanup_by_month`` processes each delivered month on its own
and records it in a ledger only after its rows are committed.  Output is
partitioned by fleet and delivering month and written with dynamic partition
overwrite, so redoing a month that was cut short replaces its partial files
instead of adding to them, and no month is ever present twice.

``merge_late_trips_by_pickup_month`` files each delivered month's rows under
the month of their pickup, so a late row joins its own month.  Inside each
pickup month the rows of one delivery sit in their own sub-partition, which
makes a rerun of a delivery replace only what that delivery wrote.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripweave.functions.time import month_label
from tripweave.plans.cleanup import (
    DEFAULT_END,
    DEFAULT_START,
    parse_day_window,
    prepare_trips,
)
from tripweave.schemas import GREEN_SCHEMA, PREPARED_COLUMNS, YELLOW_SCHEMA, ZONE_SCHEMA
from tripweave.sources.landing import data_files, landed_months, parse_month, read_landed_month, replace_partitions
from tripweave.sources.zones import read_zone_lookup

log = logging.getLogger(__name__)


def prepared_schema() -> T.StructType:
    """Types of the prepared table's columns."""
    fields = {f.name: f.dataType for f in list(YELLOW_SCHEMA.fields) + list(GREEN_SCHEMA.fields)}
    fields["pickup_datetime"] = T.TimestampNTZType()
    fields["dropoff_datetime"] = T.TimestampNTZType()
    fields["taxi_type"] = T.StringType()
    for col in PREPARED_COLUMNS:
        if col.startswith(("pickup_", "dropoff_")) and col not in fields:
            fields[col] = ZONE_SCHEMA["Zone"].dataType
    return T.StructType([T.StructField(c, fields[c], True) for c in PREPARED_COLUMNS])


# Partitions of a prepared table whose months can be replaced.
MONTH_PARTITIONS = ["taxi_type", "file_month"]
LEDGER_SCHEMA = "file_month string"


def _ledger_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}_finished_months"


def finished_months(spark: SparkSession, table_path: str) -> set[str]:
    """Months the ledger records as fully written; empty when nothing has run yet.

    Reading never creates the ledger.
    """
    ledger = _ledger_path(table_path)
    if not data_files(spark, ledger):
        return set()
    return {r["file_month"] for r in spark.read.schema(LEDGER_SCHEMA).parquet(ledger).collect()}


def _record_finished(spark: SparkSession, table_path: str, month: str) -> None:
    (spark.createDataFrame([(month,)], LEDGER_SCHEMA).coalesce(1)
     .write.mode("append").parquet(_ledger_path(table_path)))


def clean_month(spark: SparkSession, landed_path: str, zones_path: str, month: str,
                start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Prepared rows of one delivering month; reads only that month's partitions of the landed table."""
    window = parse_day_window(start, end)
    landed = read_landed_month(spark, landed_path, *parse_month(month))
    yellow, green = (landed.where(F.col("taxi_type") == tag).select(*schema.names)
                     for tag, schema in (("yellow", YELLOW_SCHEMA), ("green", GREEN_SCHEMA)))
    return prepare_trips(yellow, green, read_zone_lookup(spark, zones_path), window)


def incremental_cleanup_by_month(spark: SparkSession, landed_path: str, zones_path: str, table_path: str,
                                 months: list[str] | None = None,
                                 start: str = DEFAULT_START, end: str = DEFAULT_END) -> list[str]:
    """Clean every landed month not yet finished into ``table_path``; returns the months run.

    The table is partitioned by ``taxi_type`` and ``file_month``.  A month is
    marked finished only after its write commits, so a stop at any point
    leaves either a finished month or one that the next run redoes from
    scratch, replacing its partitions.
    """
    parse_day_window(start, end)
    done = finished_months(spark, table_path)
    ran = []
    for month in months if months is not None else landed_months(spark, landed_path):
        if month in done:
            continue
        rows = clean_month(spark, landed_path, zones_path, month, start, end)
        replace_partitions(rows, table_path, MONTH_PARTITIONS, f"file_month={month}")
        _record_finished(spark, table_path, month)
        log.info("finished month %s", month)
        ran.append(month)
    return ran


def read_prepared_partitioned(spark: SparkSession, table_path: str,
                              extra_partitions: tuple[str, ...] = ()) -> DataFrame:
    """Read a prepared table written partitioned, with its declared types and column order."""
    schema = prepared_schema()
    for name in extra_partitions:
        schema = schema.add(name, T.StringType(), True)
    return spark.read.schema(schema).parquet(table_path).select(*PREPARED_COLUMNS)


def merge_delivery(spark: SparkSession, landed_path: str, zones_path: str, month: str, table_path: str,
                   start: str = DEFAULT_START, end: str = DEFAULT_END) -> None:
    """Clean one landed month and merge its rows under their own pickup months.

    The table is partitioned by ``taxi_type``, ``pickup_month`` and then the
    delivering ``file_month``.  All sub-partitions of this delivery are
    replaced, also those that a corrected delivery no longer fills; other
    deliveries' files stay untouched.
    """
    rows = clean_month(spark, landed_path, zones_path, month, start, end)
    replace_partitions(rows.withColumn("pickup_month", month_label(F.col("pickup_datetime"))), table_path,
                       ["taxi_type", "pickup_month", "file_month"], f"file_month={month}")


def merge_late_trips_by_pickup_month(spark: SparkSession, landed_path: str, zones_path: str, table_path: str,
                                     months: list[str] | None = None,
                                     start: str = DEFAULT_START, end: str = DEFAULT_END) -> None:
    """Merge each landed month, in order, into the table partitioned by pickup month."""
    parse_day_window(start, end)
    for month in months if months is not None else landed_months(spark, landed_path):
        merge_delivery(spark, landed_path, zones_path, month, table_path, start, end)


def read_by_pickup_month(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged table with ``pickup_month`` kept, for checks of where rows sit."""
    schema = prepared_schema().add("pickup_month", T.StringType(), True)
    return spark.read.schema(schema).parquet(table_path)
