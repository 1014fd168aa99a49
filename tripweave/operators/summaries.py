"""Fleet, borough and time-of-day summaries of prepared trips.

All of these are single hash aggregations (with the map-side partial step)
over columns the scan prunes to, so they read a handful of columns and
shuffle at most one row per group per task whatever the skew of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripweave.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, duration_micros, month_label
from tripweave.operators.reports import tipped

# Service zones that are airports.
AIRPORT_SERVICE_ZONES = ["Airports", "EWR"]


def _share(part: Column, whole: Column) -> Column:
    return part.cast("double") / whole


def borough_flow_matrix(prepared: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance for every directed pickup-to-dropoff borough flow."""
    return (prepared.groupBy("pickup_borough", "dropoff_borough")
            .agg(F.count(F.lit(1)).alias("num_trips"),
                 F.sum("total_amount").alias("total_revenue"),
                 F.avg("trip_distance").alias("avg_distance")))


def monthly_fleet_summary(prepared: DataFrame) -> DataFrame:
    """Volume, revenue, mean bill and distance, and tipping rate per fleet and pickup month."""
    return (prepared.groupBy("taxi_type", month_label(F.col("pickup_datetime")).alias("month"))
            .agg(F.count(F.lit(1)).alias("num_trips"),
                 F.sum("total_amount").alias("total_revenue"),
                 F.avg("total_amount").alias("avg_total"),
                 F.avg("trip_distance").alias("avg_distance"),
                 F.count_if(tipped()).alias("_tippers"))
            .withColumn("proportion_tipped", _share(F.col("_tippers"), F.col("num_trips")))
            .drop("_tippers"))


def fare_per_mile_by_borough(prepared: DataFrame, max_distance: float = 100.0) -> DataFrame:
    """Metered fare per mile per pickup borough, over trips longer than 0 and at most ``max_distance``."""
    plausible = (F.col("trip_distance") > 0) & (F.col("trip_distance") <= F.lit(float(max_distance)))
    return (prepared.where(plausible)
            .groupBy("pickup_borough")
            .agg(F.count(F.lit(1)).alias("num_trips"),
                 F.sum("trip_distance").alias("total_miles"),
                 F.sum("fare_amount").alias("_fares"))
            .select("pickup_borough", "num_trips", "total_miles",
                    (F.col("_fares") / F.col("total_miles")).alias("fare_per_mile")))


def airport_trip_summary(prepared: DataFrame,
                         airport_zones: list[str] = AIRPORT_SERVICE_ZONES) -> DataFrame:
    """Trips from and to airport service zones, per fleet, in one pass.

    A trip between two airports counts in both directions: each qualifying
    trip is expanded into one record per direction before the aggregation.
    """
    from_airport = F.coalesce(F.col("pickup_service_zone").isin(airport_zones), F.lit(False))
    to_airport = F.coalesce(F.col("dropoff_service_zone").isin(airport_zones), F.lit(False))
    directions = F.filter(
        F.array(F.when(from_airport, F.lit("from_airport")), F.when(to_airport, F.lit("to_airport"))),
        lambda d: d.isNotNull())
    return (prepared.where(from_airport | to_airport)
            .select("taxi_type", F.explode(directions).alias("direction"),
                    "total_amount", "trip_distance", "airport_fee")
            .groupBy("taxi_type", "direction")
            .agg(F.count(F.lit(1)).alias("num_trips"),
                 F.avg("total_amount").alias("avg_total"),
                 F.avg("trip_distance").alias("avg_distance"),
                 F.sum("airport_fee").alias("total_airport_fee")))


def fleet_share_by_pickup_zone(prepared: DataFrame) -> DataFrame:
    """Trips of each fleet per pickup zone id and the green fleet's share."""
    return (prepared.groupBy("PULocationID")
            .agg(F.count_if(F.col("taxi_type") == "yellow").alias("yellow_trips"),
                 F.count_if(F.col("taxi_type") == "green").alias("green_trips"))
            .withColumn("green_share", _share(F.col("green_trips"),
                                              F.col("yellow_trips") + F.col("green_trips"))))


def passenger_count_distribution(prepared: DataFrame) -> DataFrame:
    """Trips per recorded passenger count within each fleet, and their share of the fleet.

    The share divides by a window total over the small aggregated result, not
    over trips.
    """
    counts = prepared.groupBy("taxi_type", "passenger_count").agg(
        F.count(F.lit(1)).alias("num_trips"))
    fleet_total = F.sum("num_trips").over(Window.partitionBy("taxi_type"))
    return counts.withColumn("share", _share(F.col("num_trips"), fleet_total))


def tip_rate_by_hour_and_weekday(prepared: DataFrame) -> DataFrame:
    """Tipping rate and mean tip as a share of fare by ISO weekday (1 = Monday) and pickup hour."""
    pickup = F.col("pickup_datetime")
    return (prepared.groupBy((F.weekday(pickup) + 1).alias("weekday"), F.hour(pickup).alias("hour"))
            .agg(F.count(F.lit(1)).alias("num_trips"),
                 F.count_if(tipped()).alias("_tippers"),
                 F.avg(F.when(F.col("fare_amount") > 0,
                              F.col("tip_amount") / F.col("fare_amount"))).alias("avg_tip_pct"))
            .select("weekday", "hour", "num_trips",
                    _share(F.col("_tippers"), F.col("num_trips")).alias("proportion_tipped"),
                    "avg_tip_pct"))


def trip_duration_anomalies(prepared: DataFrame) -> DataFrame:
    """Trips per fleet with a negative, zero or over-a-day duration."""
    micros = duration_micros(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    kind = (F.when(micros < 0, F.lit("negative"))
            .when(micros == 0, F.lit("zero"))
            .when(micros > F.lit(MICROS_PER_DAY), F.lit("over_24h")))
    return (prepared.select("taxi_type", kind.alias("kind"))
            .where(F.col("kind").isNotNull())
            .groupBy("taxi_type", "kind")
            .agg(F.count(F.lit(1)).alias("num_trips")))


def implausible_speed_trips(prepared: DataFrame, max_mph: float = 80.0) -> DataFrame:
    """Trips whose metered distance over a positive duration exceeds ``max_mph``."""
    micros = duration_micros(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    speed = F.col("trip_distance") / (micros / F.lit(float(MICROS_PER_HOUR)))
    return (prepared.where((micros > 0) & F.col("trip_distance").isNotNull())
            .select("taxi_type", "VendorID", "pickup_datetime", "dropoff_datetime",
                    "PULocationID", "DOLocationID", "trip_distance", "total_amount",
                    speed.alias("speed_mph"))
            .where(F.col("speed_mph") > F.lit(float(max_mph))))


def speed_by_borough_and_hour(prepared: DataFrame, max_distance: float = 100.0,
                              max_mph: float = 80.0) -> DataFrame:
    """Mean speed in miles per hour per pickup borough and pickup hour, a view of congestion.

    Uses trips with a positive duration, a distance above 0 and at most
    ``max_distance``, and a speed of at most ``max_mph``.  ``avg_mph`` is total
    miles over total hours, so long trips weigh in by their length.
    """
    micros = duration_micros(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    hours = micros / F.lit(float(MICROS_PER_HOUR))
    plausible = ((micros > 0) & (F.col("trip_distance") > 0)
                 & (F.col("trip_distance") <= F.lit(float(max_distance))))
    return (prepared.where(plausible)
            .select("pickup_borough", F.hour("pickup_datetime").alias("hour"), "trip_distance",
                    hours.alias("_hours"))
            .where(F.col("trip_distance") / F.col("_hours") <= F.lit(float(max_mph)))
            .groupBy("pickup_borough", "hour")
            .agg(F.count(F.lit(1)).alias("num_trips"), F.sum("trip_distance").alias("_miles"),
                 F.sum("_hours").alias("_total_hours"))
            .select("pickup_borough", "hour", "num_trips",
                    (F.col("_miles") / F.col("_total_hours")).alias("avg_mph")))


# DuckDB statements over a relation named ``prepared``.

BOROUGH_FLOW_MATRIX_SQL = """
SELECT pickup_borough, dropoff_borough, count(*) AS num_trips, sum(total_amount) AS total_revenue,
       avg(trip_distance) AS avg_distance
FROM prepared GROUP BY pickup_borough, dropoff_borough
"""

MONTHLY_FLEET_SUMMARY_SQL = """
SELECT taxi_type, strftime(pickup_datetime, '%Y-%m') AS month, count(*) AS num_trips,
       sum(total_amount) AS total_revenue, avg(total_amount) AS avg_total,
       avg(trip_distance) AS avg_distance,
       (count(*) FILTER (WHERE tip_amount > 0)) / count(*) AS proportion_tipped
FROM prepared GROUP BY ALL
"""

FARE_PER_MILE_BY_BOROUGH_SQL = """
SELECT pickup_borough, count(*) AS num_trips, sum(trip_distance) AS total_miles,
       sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM prepared WHERE trip_distance > 0 AND trip_distance <= 100
GROUP BY pickup_borough
"""

AIRPORT_TRIP_SUMMARY_SQL = """
WITH d AS (
  SELECT taxi_type, 'from_airport' AS direction, total_amount, trip_distance, airport_fee
  FROM prepared WHERE pickup_service_zone IN ('Airports', 'EWR')
  UNION ALL
  SELECT taxi_type, 'to_airport', total_amount, trip_distance, airport_fee
  FROM prepared WHERE dropoff_service_zone IN ('Airports', 'EWR'))
SELECT taxi_type, direction, count(*) AS num_trips, avg(total_amount) AS avg_total,
       avg(trip_distance) AS avg_distance, sum(airport_fee) AS total_airport_fee
FROM d GROUP BY taxi_type, direction
"""

FLEET_SHARE_BY_PICKUP_ZONE_SQL = """
SELECT PULocationID, count(*) FILTER (WHERE taxi_type = 'yellow') AS yellow_trips,
       count(*) FILTER (WHERE taxi_type = 'green') AS green_trips,
       (count(*) FILTER (WHERE taxi_type = 'green')) / count(*) AS green_share
FROM prepared GROUP BY PULocationID
"""

PASSENGER_COUNT_DISTRIBUTION_SQL = """
SELECT taxi_type, passenger_count, count(*) AS num_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY taxi_type) AS share
FROM prepared GROUP BY taxi_type, passenger_count
"""

TIP_RATE_BY_HOUR_AND_WEEKDAY_SQL = """
SELECT CAST(isodow(pickup_datetime) AS INTEGER) AS weekday, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       count(*) AS num_trips, (count(*) FILTER (WHERE tip_amount > 0)) / count(*) AS proportion_tipped,
       avg(CASE WHEN fare_amount > 0 THEN tip_amount / fare_amount END) AS avg_tip_pct
FROM prepared GROUP BY ALL
"""

TRIP_DURATION_ANOMALIES_SQL = """
WITH k AS (
  SELECT taxi_type, CASE WHEN dropoff_datetime < pickup_datetime THEN 'negative'
                         WHEN dropoff_datetime = pickup_datetime THEN 'zero'
                         WHEN dropoff_datetime - pickup_datetime > INTERVAL 24 HOUR THEN 'over_24h' END AS kind
  FROM prepared)
SELECT taxi_type, kind, count(*) AS num_trips FROM k WHERE kind IS NOT NULL GROUP BY ALL
"""

IMPLAUSIBLE_SPEED_TRIPS_SQL = """
SELECT * FROM (
  SELECT taxi_type, VendorID, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
         trip_distance, total_amount,
         trip_distance / (date_diff('microsecond', pickup_datetime, dropoff_datetime) / 3600000000.0) AS speed_mph
  FROM prepared WHERE dropoff_datetime > pickup_datetime AND trip_distance IS NOT NULL)
WHERE speed_mph > 80
"""

SPEED_BY_BOROUGH_AND_HOUR_SQL = """
WITH t AS (SELECT pickup_borough, CAST(hour(pickup_datetime) AS INTEGER) AS hour, trip_distance,
                  date_diff('microsecond', pickup_datetime, dropoff_datetime) / 3600000000.0 AS h
           FROM prepared
           WHERE dropoff_datetime > pickup_datetime AND trip_distance > 0 AND trip_distance <= 100)
SELECT pickup_borough, hour, count(*) AS num_trips, sum(trip_distance) / sum(h) AS avg_mph
FROM t WHERE trip_distance / h <= 80 GROUP BY pickup_borough, hour
"""
