"""Demand over time and space: counts per zone and hour or day, trends and rankings.

Every window function here runs on an already aggregated table whose size is
bounded by the calendar and the zone lookup (at most 24 hours, 365 days or a
few hundred zones per partition), never on trips, so a hot zone cannot
concentrate trips in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.functions.predicates import DayWindow


def hourly_pickup_demand(prepared: DataFrame) -> DataFrame:
    """Trips per pickup zone id, pickup date and pickup hour."""
    pickup = F.col("pickup_datetime")
    return (prepared.groupBy("PULocationID", F.to_date(pickup).alias("pickup_date"),
                             F.hour(pickup).alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("num_trips")))


def busiest_hour_per_zone(prepared: DataFrame) -> DataFrame:
    """Per pickup zone id, the hour of day with most pickups (the earliest on a tie)."""
    per_hour = (prepared.groupBy("PULocationID", F.hour("pickup_datetime").alias("hour"))
                .agg(F.count(F.lit(1)).alias("n")))
    best = F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour")))
    return (per_hour.groupBy("PULocationID")
            .agg(best.alias("best"), F.sum("n").alias("total_trips"))
            .select("PULocationID",
                    (-F.col("best.neg_hour")).alias("busiest_hour"),
                    F.col("best.n").alias("hour_trips"),
                    "total_trips"))


def zone_daily_demand_rolling_avg(prepared: DataFrame, window: DayWindow) -> DataFrame:
    """Daily pickups per zone id for every date of ``window``, with a 7-day trailing mean.

    Days without trips count as zero.  The dense zone-by-date grid is made by
    expanding each zone into the window's dates (a generator, not a join), so
    its size is zones times days, independent of trip volume.  The trailing
    mean uses only dates inside the window, so the first six average fewer.
    """
    daily = (prepared.groupBy("PULocationID", F.to_date("pickup_datetime").alias("pickup_date"))
             .agg(F.count(F.lit(1)).alias("num_trips")))
    dates = F.sequence(F.lit(window.start), F.lit(window.end), F.expr("INTERVAL 1 DAY"))
    # Zones come from the daily counts, so the trips are scanned and aggregated once.
    grid = (daily.select("PULocationID").distinct()
            .select("PULocationID", F.explode(dates).alias("pickup_date")))
    filled = (grid.join(daily, ["PULocationID", "pickup_date"], "left")
              .withColumn("num_trips", F.coalesce(F.col("num_trips"), F.lit(0).cast("bigint"))))
    trailing = Window.partitionBy("PULocationID").orderBy("pickup_date").rowsBetween(-6, 0)
    return filled.select("PULocationID", "pickup_date", "num_trips",
                         F.avg("num_trips").over(trailing).alias("avg_7d"))


def month_over_month_zone_growth(prepared: DataFrame, window: DayWindow) -> DataFrame:
    """Monthly pickups per zone id and the relative change from the calendar month before.

    ``prev_trips`` is 0 when the zone had no pickups the month before and NULL
    for the window's first month; ``growth`` is NULL when there is nothing to
    compare with.
    """
    pickup = F.col("pickup_datetime")
    monthly = (prepared.groupBy("PULocationID",
                                (F.year(pickup) * 12 + F.month(pickup) - 1).alias("month_index"))
               .agg(F.count(F.lit(1)).alias("num_trips")))
    previous = monthly.select("PULocationID", (F.col("month_index") + 1).alias("month_index"),
                              F.col("num_trips").alias("_prev"))
    first_index = window.start.year * 12 + window.start.month - 1
    prev = F.when(F.col("month_index") == first_index, F.lit(None).cast("bigint")) \
            .otherwise(F.coalesce(F.col("_prev"), F.lit(0).cast("bigint")))
    label = F.format_string("%04d-%02d", F.floor(F.col("month_index") / 12).cast("int"),
                            (F.col("month_index") % 12 + 1).cast("int"))
    return (monthly.join(previous, ["PULocationID", "month_index"], "left")
            .select("PULocationID", label.alias("month"), "num_trips", prev.alias("prev_trips"))
            .withColumn("growth", F.when(F.col("prev_trips") > 0,
                                         (F.col("num_trips") - F.col("prev_trips"))
                                         / F.col("prev_trips"))))


def daily_revenue_running_total(prepared: DataFrame) -> DataFrame:
    """Billed revenue per fleet and pickup date, with its running total through the year."""
    daily = (prepared.groupBy("taxi_type", F.to_date("pickup_datetime").alias("pickup_date"))
             .agg(F.sum("total_amount").alias("day_revenue")))
    upto = (Window.partitionBy("taxi_type").orderBy("pickup_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_revenue", F.sum("day_revenue").over(upto))


def zone_net_flow_by_hour(prepared: DataFrame) -> DataFrame:
    """Departures, arrivals and net inflow per zone id and hour of day, in one pass.

    Each trip is expanded into a departure record (pickup zone, pickup hour)
    and an arrival record (dropoff zone, dropoff hour); one aggregation then
    sums both sides.
    """
    sides = F.array(
        F.struct(F.col("PULocationID").alias("zone_id"), F.hour("pickup_datetime").alias("hour"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("DOLocationID").alias("zone_id"), F.hour("dropoff_datetime").alias("hour"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")))
    return (prepared.select(F.inline(sides))
            .groupBy("zone_id", "hour")
            .agg(F.sum("dep").cast("bigint").alias("departures"),
                 F.sum("arr").cast("bigint").alias("arrivals"))
            .withColumn("net_inflow", F.col("arrivals") - F.col("departures")))


def top_dropoffs_per_pickup_zone(prepared: DataFrame, top: int = 5) -> DataFrame:
    """For each pickup zone name, dropoff zone names ranked by trips; ranks up to ``top`` kept, ties included."""
    pairs = (prepared.groupBy("pickup_zone", "dropoff_zone")
             .agg(F.count(F.lit(1)).alias("num_trips")))
    ranked = pairs.withColumn(
        "dropoff_rank", F.rank().over(Window.partitionBy("pickup_zone").orderBy(F.desc("num_trips"))))
    return ranked.where(F.col("dropoff_rank") <= top)


def hourly_counts(prepared: DataFrame) -> DataFrame:
    """Trips per pickup zone id and hour of day, the input of profile-based models."""
    return (prepared.groupBy("PULocationID", F.hour("pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("num_trips")))



# DuckDB statements over a relation named ``prepared``.

HOURLY_PICKUP_DEMAND_SQL = """
SELECT PULocationID, CAST(pickup_datetime AS DATE) AS pickup_date,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS num_trips
FROM prepared GROUP BY ALL
"""

BUSIEST_HOUR_PER_ZONE_SQL = """
WITH h AS (SELECT PULocationID, CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS n
           FROM prepared GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY n DESC, hour) AS rn,
             sum(n) OVER (PARTITION BY PULocationID) AS total_trips FROM h)
SELECT PULocationID, hour AS busiest_hour, n AS hour_trips, CAST(total_trips AS BIGINT) AS total_trips
FROM r WHERE rn = 1
"""

ZONE_DAILY_DEMAND_ROLLING_AVG_SQL = """
WITH z AS (SELECT DISTINCT PULocationID FROM prepared),
d AS (SELECT CAST(range AS DATE) AS pickup_date
      FROM range(DATE '2022-01-01', DATE '2023-01-01', INTERVAL 1 DAY)),
c AS (SELECT PULocationID, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS n
      FROM prepared GROUP BY ALL),
g AS (SELECT z.PULocationID, d.pickup_date, coalesce(c.n, 0) AS num_trips
      FROM z CROSS JOIN d LEFT JOIN c ON c.PULocationID = z.PULocationID AND c.pickup_date = d.pickup_date)
SELECT PULocationID, pickup_date, CAST(num_trips AS BIGINT) AS num_trips,
       avg(num_trips) OVER (PARTITION BY PULocationID ORDER BY pickup_date
                            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM g
"""

MONTH_OVER_MONTH_ZONE_GROWTH_SQL = """
WITH m AS (SELECT PULocationID, strftime(pickup_datetime, '%Y-%m') AS month,
                  date_trunc('month', pickup_datetime) AS ms, count(*) AS num_trips
           FROM prepared GROUP BY ALL),
j AS (SELECT a.PULocationID, a.month, a.num_trips,
             CASE WHEN a.month = '2022-01' THEN NULL ELSE coalesce(b.num_trips, 0) END AS prev_trips
      FROM m a LEFT JOIN m b ON b.PULocationID = a.PULocationID AND b.ms = a.ms - INTERVAL 1 MONTH)
SELECT PULocationID, month, num_trips, prev_trips,
       CASE WHEN prev_trips > 0 THEN (num_trips - prev_trips) / prev_trips END AS growth
FROM j
"""

DAILY_REVENUE_RUNNING_TOTAL_SQL = """
WITH d AS (SELECT taxi_type, CAST(pickup_datetime AS DATE) AS pickup_date, sum(total_amount) AS day_revenue
           FROM prepared GROUP BY ALL)
SELECT taxi_type, pickup_date, day_revenue,
       sum(day_revenue) OVER (PARTITION BY taxi_type ORDER BY pickup_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM d
"""

ZONE_NET_FLOW_BY_HOUR_SQL = """
WITH dep AS (SELECT PULocationID AS zone_id, CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS n
             FROM prepared GROUP BY ALL),
arr AS (SELECT DOLocationID AS zone_id, CAST(hour(dropoff_datetime) AS INTEGER) AS hour, count(*) AS n
        FROM prepared GROUP BY ALL)
SELECT coalesce(dep.zone_id, arr.zone_id) AS zone_id, coalesce(dep.hour, arr.hour) AS hour,
       coalesce(dep.n, 0) AS departures, coalesce(arr.n, 0) AS arrivals,
       coalesce(arr.n, 0) - coalesce(dep.n, 0) AS net_inflow
FROM dep FULL OUTER JOIN arr ON dep.zone_id = arr.zone_id AND dep.hour = arr.hour
"""

TOP_DROPOFFS_PER_PICKUP_ZONE_SQL = """
WITH p AS (SELECT pickup_zone, dropoff_zone, count(*) AS num_trips FROM prepared GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY pickup_zone ORDER BY num_trips DESC) AS INTEGER) AS dropoff_rank
      FROM p)
SELECT * FROM r WHERE dropoff_rank <= 5
"""
