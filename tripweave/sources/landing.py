"""Landing raw trips in one table partitioned by fleet, year and month of the delivering file.

The landed table lets one month be reloaded or read alone.  Writes use
dynamic partition overwrite, and a month that is landed again is replaced as a
whole, also where a fleet has no rows left in it. Every other month's files
stay untouched; rerunning a landing is therefore idempotent.  Reads of one month
filter on the partition columns, which Spark turns into partition pruning:
only that month's folders are listed and scanned.

Rows are written by the tasks that read them, without a repartition: input
splits come from monthly files, so each task writes to few partitions, and a
hot month never funnels into one task.  A task keeps a file open per partition
instead of sorting its rows by partition, so it needs no memory for them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripweave.schemas import GREEN_SCHEMA, LANDED_COLUMNS, YELLOW_SCHEMA

PARTITION_COLUMNS = ["taxi_type", "year", "month"]

# Upper bound on rows per written file, so a large month becomes several files.
MAX_RECORDS_PER_FILE = 5_000_000

# Partitions that a task writes at the same time: five years of both fleets. It sorts only rows of further ones.
OPEN_PARTITIONS = 120


def landed_schema() -> T.StructType:
    fields = {f.name: f for f in list(YELLOW_SCHEMA.fields) + list(GREEN_SCHEMA.fields)}
    fields["taxi_type"] = T.StructField("taxi_type", T.StringType(), True)
    fields["year"] = T.StructField("year", T.IntegerType(), True)
    fields["month"] = T.StructField("month", T.IntegerType(), True)
    return T.StructType([fields[name] for name in LANDED_COLUMNS])


def _file_period(label: Column) -> tuple[Column, Column]:
    ok = label.rlike(r"^[0-9]{4}-[0-9]{2}$")
    year = F.when(ok, F.substring(label, 1, 4).try_cast("int"))
    month = F.when(ok, F.substring(label, 6, 2).try_cast("int"))
    return year, month


def tag_for_landing(yellow_raw: DataFrame, green_raw: DataFrame) -> DataFrame:
    """Both raw fleets in the landed layout: tagged, with the file's year and month; nothing cleaned."""
    year, month = _file_period(F.col("file_month"))
    parts = [frame.select(F.lit(tag).alias("taxi_type"), year.alias("year"), month.alias("month"), "*")
             for tag, frame in (("yellow", yellow_raw), ("green", green_raw))]
    both = parts[0].unionByName(parts[1], allowMissingColumns=True)
    return both.select(*LANDED_COLUMNS)


def data_files(spark: SparkSession, folder: str) -> set[str]:
    """The data files of a table's folder; none if the folder does not exist yet."""
    try:
        return set(spark.read.schema("unread int").parquet(folder).inputFiles())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Inside, tasks write each row to its partition as it comes, instead of sorting all their rows first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def replace_partitions(rows: DataFrame, table_path: str, partition_by: list[str],
                       whole: str | None = None) -> None:
    """Write ``rows``, replacing the partitions they fall in and leaving other partitions' files alone.

    ``whole`` names partitions that the rows replace as a whole, as a piece of
    their folders' path such as ``year=2022/month=6``: those that get no row end
    up empty.  They are the ones whose files outlive the write, so a run that was
    stopped in between is mended by running it again.
    """
    def held() -> set[str]:
        return {f for f in data_files(spark, table_path) if f"/{whole}/" in f} if whole else set()

    spark = rows.sparkSession
    before = held()
    with unsorted_writes(spark):
        (rows.write
         .mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
         .partitionBy(*partition_by)
         .parquet(table_path))
    nothing = spark.createDataFrame([], rows.drop(*partition_by).schema)
    for folder in sorted({unquote(f.rsplit("/", 1)[0]) for f in before & held()}):
        nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)


def land_trips(rows: DataFrame, table_path: str, month: str | None = None) -> None:
    """Write landed rows, replacing the (fleet, year, month) partitions they contain.

    With ``month`` (``'YYYY-MM'``) the rows are all there is of that delivering
    month: a fleet without rows in it loses the ones it had.
    """
    whole = "year={}/month={}".format(*parse_month(month)) if month else None
    replace_partitions(rows, table_path, PARTITION_COLUMNS, whole)


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    """The whole landed table with its declared types, partition columns included."""
    return spark.read.schema(landed_schema()).parquet(table_path).select(*LANDED_COLUMNS)


def read_landed_month(spark: SparkSession, table_path: str, year: int, month: int) -> DataFrame:
    """One delivered month of both fleets; the filter prunes every other month's partitions."""
    return (read_landed(spark, table_path)
            .where((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month))))


def landed_months(spark: SparkSession, table_path: str) -> list[str]:
    """Delivering months in the landed table, oldest first, told from the names of its folders."""
    found = (re.search(r"/year=(\d+)/month=(\d+)/", file) for file in data_files(spark, table_path))
    return sorted({f"{int(m[1]):04d}-{int(m[2]):02d}" for m in found if m})


def parse_month(label: str) -> tuple[int, int]:
    """``'YYYY-MM'`` as (year, month), rejecting anything else."""
    text = label.strip()
    if len(text) != 7 or text[4] != "-" or not (text[:4].isdigit() and text[5:].isdigit()):
        raise ValueError(f"month must look like YYYY-MM, got {label!r}")
    year, month = int(text[:4]), int(text[5:])
    if not 1 <= month <= 12:
        raise ValueError(f"month out of range in {label!r}")
    return year, month


# DuckDB statements over views yellow_trips and green_trips.

# Every raw row of both fleets in the landed layout.
LANDED_TRIPS_SQL = """
SELECT 'yellow' AS taxi_type, CAST(substr(file_month, 1, 4) AS INTEGER) AS year,
       CAST(substr(file_month, 6, 2) AS INTEGER) AS month, VendorID, tpep_pickup_datetime,
       tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag,
       PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, airport_fee, file_month,
       CAST(NULL AS TIMESTAMP) AS lpep_pickup_datetime, CAST(NULL AS TIMESTAMP) AS lpep_dropoff_datetime,
       CAST(NULL AS DOUBLE) AS ehail_fee, CAST(NULL AS DOUBLE) AS trip_type
FROM yellow_trips
UNION ALL
SELECT 'green', CAST(substr(file_month, 1, 4) AS INTEGER), CAST(substr(file_month, 6, 2) AS INTEGER),
       VendorID, NULL, NULL, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag,
       PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, NULL, file_month,
       lpep_pickup_datetime, lpep_dropoff_datetime, ehail_fee, trip_type
FROM green_trips
"""

# The landed rows of the delivering month 2022-03.
LANDED_MARCH_SQL = f"SELECT * FROM ({LANDED_TRIPS_SQL}) WHERE year = 2022 AND month = 3"
