"""Refunds matched with the trips they reverse while both stream in.

A refund is a record with a negative total; its trip has the opposite total and the
same vendor, times and zones, and is delivered at most one month before or after.
Both sides wait in an outer join whose watermarks follow the months delivered: a
trip is forgotten once no refund can reach it, and a refund once no further delivery
of its trip can come. Then it is reported, once, with the earliest month
that delivered its trip, or with none.

The clock is the delivering month, not the pickup, so late trips aren't lost. It moves
only when something is delivered: the refunds of the last two months wait until later
months, or a closing record (``closing_record``), arrive.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripweave.operators.audit import DROPOFF_COLUMN, PICKUP_COLUMN

IDENTITY = ["VendorID", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"]
REFUND_KEY = ["taxi_type", "file_month", *IDENTITY, "total_amount"]
#: Firsts of adjacent months are at most 31 days apart, those of others at least 59.
REACH = "32 days"


def trip_records(raw: DataFrame, taxi_type: str) -> DataFrame:
    """A fleet's raw records under common names, with the first of the delivering month as ``delivered``.

    A month may arrive in several batches: the watermark stays a day behind it.
    """
    return (raw.select(F.lit(taxi_type).alias("taxi_type"), "file_month", "VendorID",
                       F.col(PICKUP_COLUMN[taxi_type]).alias("pickup_datetime"),
                       F.col(DROPOFF_COLUMN[taxi_type]).alias("dropoff_datetime"),
                       "PULocationID", "DOLocationID", "total_amount",
                       F.try_to_timestamp("file_month", F.lit("yyyy-MM")).alias("delivered"))
            .withWatermark("delivered", "1 day"))


def match_refunds(yellow_raw: DataFrame, green_raw: DataFrame) -> DataFrame:
    """Every distinct refund of both streams with ``trip_month``; for append mode.

    A NULL in the vendor, times or zones matches nothing, but equals NULL when refunds repeat.
    """
    def records() -> DataFrame:
        return trip_records(yellow_raw, "yellow").unionByName(trip_records(green_raw, "green"))

    # Records of all kinds must reach the watermarks, or a month without refunds would hold the clock back.
    # Multiplied by the (positive) month, the total keeps its sign, and the filters stay above the watermarks.
    sign = F.col("total_amount") * F.unix_seconds("delivered")
    refunds, trips = records().where(sign < 0).alias("r"), records().where(sign > 0).alias("t")
    same = [F.col(f"r.{c}") == F.col(f"t.{c}") for c in ["taxi_type", *IDENTITY]]
    within = F.expr(f"t.delivered BETWEEN r.delivered - INTERVAL {REACH} AND r.delivered + INTERVAL {REACH}")
    opposite = F.col("t.total_amount") == -F.col("r.total_amount")
    return (refunds.join(trips, reduce(lambda a, b: a & b, [*same, opposite, within]), "left_outer")
            .groupBy(F.col("r.delivered"), *(F.col(f"r.{c}") for c in REFUND_KEY))
            .agg(F.min("t.file_month").alias("trip_month"))
            .select(*REFUND_KEY, "trip_month"))


def closing_record(spark: SparkSession, schema: T.StructType, month: str) -> DataFrame:
    """A record of no trip and no charge, delivered in ``month``: where no more trips come, it moves the clock there.

    Its fields are filled, as records without a vendor, times or zones never get as far as the clock.
    """
    blank = {"string": month, "timestamp_ntz": dt.datetime(1970, 1, 1), "bigint": 0, "double": 0.0}
    return spark.createDataFrame([tuple(blank[f.dataType.simpleString()] for f in schema)], schema)


# DuckDB statement of the final result over the raw tables.
REFUND_MATCHES_SQL = """
WITH records AS (
  SELECT 'yellow' AS taxi_type, file_month, VendorID, tpep_pickup_datetime AS pickup_datetime,
         tpep_dropoff_datetime AS dropoff_datetime, PULocationID, DOLocationID, total_amount FROM yellow_trips
  UNION ALL
  SELECT 'green', file_month, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
         total_amount FROM green_trips
), refunds AS (SELECT DISTINCT * FROM records WHERE total_amount < 0)
SELECT r.*, min(t.file_month) AS trip_month
FROM refunds r LEFT JOIN records t
  ON t.taxi_type = r.taxi_type AND t.VendorID = r.VendorID AND t.pickup_datetime = r.pickup_datetime
 AND t.dropoff_datetime = r.dropoff_datetime AND t.PULocationID = r.PULocationID AND t.DOLocationID = r.DOLocationID
 AND t.total_amount = -r.total_amount
 AND abs(date_diff('month', (r.file_month || '-01')::DATE, (t.file_month || '-01')::DATE)) <= 1
GROUP BY ALL
"""
