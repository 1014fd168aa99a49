"""How hard the fleets work: trips under way at the same time, and the vehicles a day's trips need.

Both questions follow time from one record to the next.  A fleet's trips are too
many for one task to walk through, so time is cut into short ranges that are
worked on side by side, and only what one range leaves to the next is carried
over: a number of trips under way, or the vehicles that still wait.
"""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.workspace import new_run_dir

#: Zone ids that name a real area.
FIRST_AREA, LAST_AREA = 1, 263


def forward_trips(trips: DataFrame) -> DataFrame:
    """Trips that end after they begin, exact repeats counted once (NULL equals NULL)."""
    return trips.distinct().where("dropoff_datetime > pickup_datetime")


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Per fleet and day: the most trips under way at one moment, and the first such moment.

    A trip is under way from its pickup up to, but not including, its dropoff, on
    every day that it touches.  Pickups count up and dropoffs count down; equal
    times are summed before anything is shuffled by time.  The balance of each minute
    is carried to the following ones (a year has half a million), and running
    sums within a minute give every moment's number.
    """
    ends = (forward_trips(trips)
            .select("taxi_type", F.inline(F.array(
                F.struct(F.col("pickup_datetime").alias("moment"), F.lit(1).alias("change")),
                F.struct(F.col("dropoff_datetime").alias("moment"), F.lit(-1).alias("change")))))
            .groupBy("taxi_type", "moment").agg(F.sum("change").alias("change")))
    # A day may begin, or pass, with trips under way and no pickup or dropoff at all.
    midnights = (ends.groupBy("taxi_type").agg(F.min(F.to_date("moment")).alias("first"), F.max(F.to_date("moment")).alias("last"))
                 .select("taxi_type", F.explode(F.sequence("first", "last")).alias("day"))
                 .select("taxi_type", F.col("day").cast("timestamp_ntz").alias("moment"), F.lit(0).cast("bigint").alias("change")))
    moments = (ends.unionByName(midnights).groupBy("taxi_type", "moment").agg(F.sum("change").alias("change"))
               .withColumn("day", F.to_date("moment"))
               .withColumn("minute", F.hour("moment") * 60 + F.minute("moment")))
    minute = ["taxi_type", "day", "minute"]
    before = Window.partitionBy("taxi_type").orderBy("day", "minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = (moments.groupBy(*minute).agg(F.sum("change").alias("balance"))
               .select(*minute, F.coalesce(F.sum("balance").over(before), F.lit(0)).alias("carried")))
    so_far = Window.partitionBy(*minute).orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    return (moments.join(carried, minute)
            .withColumn("under_way", F.col("carried") + F.sum("change").over(so_far))
            .groupBy("taxi_type", "day")
            .agg(F.min(F.struct((-F.col("under_way")).alias("fewer"), "moment")).alias("peak"))
            .select("taxi_type", "day", (-F.col("peak.fewer")).alias("peak_trips"), F.col("peak.moment").alias("peak_time"))
            .where("peak_trips > 0"))


def _serve(max_wait: dt.timedelta):
    """Lets pickups take the vehicles that have waited longest in their zone.

    As all wait equally long, that serves as many pickups as any choice could. Rows
    come sorted by zone and moment, so only one zone's waiting vehicles are held.
    """
    def serve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting, served, found = None, deque(), 0, []

        def close() -> None:
            if key:
                found.append((*key, None, 0, served))
                found.extend((*key, moment, vehicles, 0) for moment, vehicles in waiting)

        for batch in batches:
            for *now, moment, dropoffs, pickups in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if now != key:
                    close()
                    key, waiting, served = now, deque(), 0
                if dropoffs:
                    waiting.append([moment, dropoffs])
                while waiting and waiting[0][0] + max_wait < moment:
                    waiting.popleft()
                while pickups and waiting:
                    taken = min(pickups, waiting[0][1])
                    served, pickups = served + taken, pickups - taken
                    waiting[0][1] -= taken
                    if not waiting[0][1]:
                        waiting.popleft()
            yield _served_rows(found)
            found = []
        close()
        yield _served_rows(found)
    return serve


def _served_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.date32(), pa.int64(), pa.timestamp("us"), pa.int64(), pa.int64()]
    columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                                      names=["taxi_type", "pickup_date", "zone", "moment", "dropoffs", "served"])


def vehicles_needed_per_day(trips: DataFrame, max_wait: int = 30, ranges: int = 4) -> DataFrame:
    """Per fleet and day: trips, and the fewest vehicles that can serve them all.

    After a trip a vehicle waits in the dropoff zone for up to ``max_wait`` minutes and may take
    any trip of the same fleet and day that starts there.  Every trip that takes a
    waiting vehicle saves one, and zones don't compete for vehicles, so each zone is
    matched by itself.  Arrivals and departures are counted per zone and moment first.
    The day is cut into ``ranges``; each is matched for all zones and days at once, and
    hands on the vehicles that still wait, so a busy zone is never walked through whole.
    """
    spark, run = trips.sparkSession, new_run_dir(trips.sparkSession, "vehicles")
    day, minute = F.to_date("pickup_datetime").alias("pickup_date"), F.hour("moment") * 60 + F.minute("moment")

    def at(zone: str, time: str, dropoffs: int) -> DataFrame:
        return (served_trips.where(F.col(zone).between(FIRST_AREA, LAST_AREA))
                .select("taxi_type", "pickup_date", F.col(zone).alias("zone"), F.col(time).alias("moment"),
                        F.lit(dropoffs).alias("dropoffs"), F.lit(1 - dropoffs).alias("pickups")))

    (forward_trips(trips).select("taxi_type", day, "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID")
     .write.parquet(f"{run}/trips"))
    served_trips = spark.read.parquet(f"{run}/trips")
    key = ["taxi_type", "pickup_date", "zone"]
    counted = (
        at("DOLocationID", "dropoff_datetime", 1).where("to_date(moment) = pickup_date")
        .unionByName(at("PULocationID", "pickup_datetime", 0))
        .groupBy(*key, "moment").agg(F.sum("dropoffs").alias("dropoffs"), F.sum("pickups").alias("pickups"))
        .withColumn("range", F.floor(minute * ranges / 1440).cast("int")))
    counted.write.partitionBy("range").parquet(f"{run}/moments")
    moments = spark.read.schema(counted.schema).parquet(f"{run}/moments")

    wait, done = dt.timedelta(minutes=max_wait), []
    for number in range(ranges):
        rows = moments.where(F.col("range") == number).drop("range")
        if done:
            still = minute + 1 + max_wait >= number * 1440 / ranges
            rows = rows.unionByName(done[-1].where((F.col("dropoffs") > 0) & still).drop("served")
                                    .withColumn("pickups", F.lit(0).cast("bigint")))
        schema = "taxi_type string, pickup_date date, zone bigint, moment timestamp_ntz, dropoffs bigint, served bigint"
        (rows.repartition(*key).sortWithinPartitions(*key, "moment").select(*key, "moment", "dropoffs", "pickups")
         .mapInArrow(_serve(wait), schema).write.parquet(f"{run}/served/{number}"))
        done.append(spark.read.schema(schema).parquet(f"{run}/served/{number}"))
    served = reduce(DataFrame.unionByName, done).groupBy("taxi_type", "pickup_date").agg(F.sum("served").alias("served"))
    return (served_trips.groupBy("taxi_type", "pickup_date").agg(F.count("*").alias("num_trips"))
            .join(served, ["taxi_type", "pickup_date"], "left")
            .select("taxi_type", "pickup_date", "num_trips",
                    (F.col("num_trips") - F.coalesce("served", F.lit(0))).alias("vehicles_needed")))


# DuckDB statement of the peaks, over a relation named ``prepared``.
TRIPS_IN_PROGRESS_SQL = """
WITH forward AS (
  SELECT DISTINCT * FROM prepared WHERE dropoff_datetime > pickup_datetime
), days AS (
  SELECT taxi_type, pickup_datetime, dropoff_datetime, unnest(generate_series(
    date_trunc('day', pickup_datetime), dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
  FROM forward
), ends AS (
  SELECT taxi_type, day, greatest(pickup_datetime, day) AS moment, 1 AS change FROM days
  UNION ALL
  SELECT taxi_type, day, dropoff_datetime, -1 FROM days WHERE dropoff_datetime < day + INTERVAL 1 DAY
), sums AS (
  SELECT taxi_type, day, moment, sum(sum(change)) OVER (PARTITION BY taxi_type, day ORDER BY moment) AS under_way
  FROM ends GROUP BY taxi_type, day, moment
)
SELECT taxi_type, day::DATE AS day, max(under_way)::BIGINT AS peak_trips,
       arg_max(moment, (under_way, -epoch_us(moment))) AS peak_time
FROM sums GROUP BY taxi_type, day
"""
