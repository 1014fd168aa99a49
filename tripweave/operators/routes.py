"""Statistics per directed zone-id route: fare spread, fare outliers and trip durations.

Route statistics are aggregations with a map-side partial step.  Where rows
must be compared with their route's statistics (outliers), the statistics are
joined back: their size is bounded by the number of routes (the square of the
lookup's size, never the trip count), and they are broadcast only after that
bound is checked.  The exact median is computed from a per-route histogram of
durations, so a route holding a third of all trips contributes one row per
distinct duration instead of one row per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.functions.time import MICROS_PER_MINUTE, duration_micros
from tripweave.operators.enrich import fits_broadcast, join_statistics
from tripweave.workspace import checkpoint_root

ROUTE_KEYS = ["PULocationID", "DOLocationID"]


def route_fare_stats(prepared: DataFrame, min_trips: int = 30) -> DataFrame:
    """Count, min, max, mean and population standard deviation of billed totals per route."""
    return (prepared.groupBy(*ROUTE_KEYS)
            .agg(F.count(F.lit(1)).alias("num_trips"),
                 F.min("total_amount").alias("min_total"),
                 F.max("total_amount").alias("max_total"),
                 F.avg("total_amount").alias("avg_total"),
                 F.stddev_pop("total_amount").alias("stddev_total"))
            .where(F.col("num_trips") >= min_trips))


def route_fare_spread(prepared: DataFrame, min_trips: int = 30) -> DataFrame:
    """Spread of billed totals on each route with at least ``min_trips`` trips."""
    return route_fare_stats(prepared, min_trips)


def route_fare_outliers(prepared: DataFrame, min_trips: int = 30, limit: float = 3.0) -> DataFrame:
    """Trips whose billed total lies more than ``limit`` standard deviations from their route's mean.

    The statistics are checkpointed, so the trips are read twice: once for them
    and once to be compared with them.
    """
    checkpoint_root(prepared.sparkSession)
    stats = (route_fare_stats(prepared, min_trips)
             .where(F.col("stddev_total") > 0)
             .select(*ROUTE_KEYS, F.col("avg_total").alias("route_mean"),
                     F.col("stddev_total").alias("route_stddev"))
             .checkpoint())
    z = (F.col("total_amount") - F.col("route_mean")) / F.col("route_stddev")
    return (join_statistics(prepared, stats, ROUTE_KEYS, fits_broadcast(stats))
            .where(F.abs(F.col("total_amount") - F.col("route_mean"))
                   > F.lit(float(limit)) * F.col("route_stddev"))
            .select("taxi_type", "pickup_datetime", "dropoff_datetime", *ROUTE_KEYS,
                    "total_amount", "route_mean", "route_stddev", z.alias("z_score")))


def route_duration_stats(prepared: DataFrame) -> DataFrame:
    """Trip count, mean and exact median duration in minutes per route."""
    return duration_stats(prepared, ROUTE_KEYS)


def duration_stats(trips: DataFrame, keys: list[str]) -> DataFrame:
    """Trip count, mean and exact median duration in minutes per group, over positive durations.

    The median of an even count is the mean of the two middle durations.  It
    is read off a per-group histogram (distinct duration and its count, built
    with partial aggregation) whose running counts come from a window.  Spark's
    exact ``median`` would also aggregate value counts, but it keeps a group's
    distinct values in one in-memory buffer; the window sorts them with Spark's
    external sorter, which spills to disk when a hot group has many of them.
    """
    micros = duration_micros(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    histogram = (trips.select(*keys, micros.alias("d"))
                 .where(F.col("d") > 0)
                 .groupBy(*keys, "d")
                 .agg(F.count(F.lit(1)).alias("c")))
    group = Window.partitionBy(*keys)
    upto = group.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (histogram.withColumn("cum", F.sum("c").over(upto))
              .withColumn("n", F.sum("c").over(group)))
    lo_pos = F.floor((F.col("n") + 1) / 2)
    hi_pos = F.floor(F.col("n") / 2) + 1
    minute = F.lit(float(MICROS_PER_MINUTE))
    return (ranked.groupBy(*keys)
            .agg(F.sum("c").alias("num_trips"),
                 F.sum(F.col("d").cast("double") * F.col("c")).alias("_total"),
                 F.min(F.when(F.col("cum") >= lo_pos, F.col("d"))).alias("_lo"),
                 F.min(F.when(F.col("cum") >= hi_pos, F.col("d"))).alias("_hi"))
            .select(*keys, "num_trips",
                    (F.col("_total") / F.col("num_trips") / minute).alias("avg_minutes"),
                    ((F.col("_lo") + F.col("_hi")) / 2 / minute).alias("median_minutes")))


def zone_pair_share_of_revenue(prepared: DataFrame, top: int = 10) -> DataFrame:
    """Each fleet's ``top`` zone-id routes by billed revenue, their share and the running share.

    Shows how concentrated a fleet's revenue is.  Route revenue is one
    partially aggregated sum; the ranking window runs over one fleet's routes,
    at most the square of the lookup's size.  Ties in revenue are ordered by
    the route ids.
    """
    per_route = (prepared.groupBy("taxi_type", *ROUTE_KEYS)
                 .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("num_trips")))
    fleet = Window.partitionBy("taxi_type")
    order = fleet.orderBy(F.desc("revenue"), *ROUTE_KEYS)
    ranked = (per_route
              .withColumn("route_rank", F.row_number().over(order))
              .withColumn("revenue_share", F.col("revenue") / F.sum("revenue").over(fleet))
              .withColumn("cumulative_share",
                          F.sum("revenue").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                          / F.sum("revenue").over(fleet)))
    return (ranked.where(F.col("route_rank") <= top)
            .select("taxi_type", "route_rank", *ROUTE_KEYS, "num_trips", "revenue", "revenue_share",
                    "cumulative_share"))


# DuckDB statements over a relation named ``prepared``.

ROUTE_FARE_SPREAD_SQL = """
SELECT PULocationID, DOLocationID, count(*) AS num_trips, min(total_amount) AS min_total,
       max(total_amount) AS max_total, avg(total_amount) AS avg_total,
       stddev_pop(total_amount) AS stddev_total
FROM prepared GROUP BY ALL HAVING count(*) >= 30
"""

ROUTE_FARE_OUTLIERS_SQL = f"""
WITH s AS ({ROUTE_FARE_SPREAD_SQL})
SELECT p.taxi_type, p.pickup_datetime, p.dropoff_datetime, p.PULocationID, p.DOLocationID,
       p.total_amount, s.avg_total AS route_mean, s.stddev_total AS route_stddev,
       (p.total_amount - s.avg_total) / s.stddev_total AS z_score
FROM prepared p JOIN s ON p.PULocationID = s.PULocationID AND p.DOLocationID = s.DOLocationID
WHERE s.stddev_total > 0 AND abs(p.total_amount - s.avg_total) > 3 * s.stddev_total
"""

ROUTE_DURATION_STATS_SQL = """
WITH d AS (SELECT PULocationID, DOLocationID,
                  date_diff('microsecond', pickup_datetime, dropoff_datetime) AS us
           FROM prepared WHERE dropoff_datetime > pickup_datetime)
SELECT PULocationID, DOLocationID, count(*) AS num_trips, avg(us) / 60000000.0 AS avg_minutes,
       median(us) / 60000000.0 AS median_minutes
FROM d GROUP BY ALL
"""

ZONE_PAIR_SHARE_OF_REVENUE_SQL = """
WITH r AS (SELECT taxi_type, PULocationID, DOLocationID, sum(total_amount) AS revenue, count(*) AS num_trips
           FROM prepared GROUP BY taxi_type, PULocationID, DOLocationID),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY taxi_type ORDER BY revenue DESC, PULocationID, DOLocationID)
                     AS INTEGER) AS route_rank,
             revenue / sum(revenue) OVER (PARTITION BY taxi_type) AS revenue_share,
             sum(revenue) OVER (PARTITION BY taxi_type ORDER BY revenue DESC, PULocationID, DOLocationID
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               / sum(revenue) OVER (PARTITION BY taxi_type) AS cumulative_share
      FROM r)
SELECT taxi_type, route_rank, PULocationID, DOLocationID, num_trips, revenue, revenue_share, cumulative_share
FROM k WHERE route_rank <= 10
"""
