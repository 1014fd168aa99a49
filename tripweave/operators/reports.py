"""Grouped reports over prepared trips: tipping, fares by destination and routes.

Every report is one hash aggregation with a map-side partial step, so a hot
zone is combined inside each task before the shuffle and the shuffle carries
at most one row per group per task.  Sorts run on the small aggregated
result.  Ties on the sort measure are broken by the group keys (ascending,
NULL last), so written reports have a stable order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DROPOFF_KEYS = ["dropoff_service_zone", "dropoff_borough", "dropoff_zone"]
ROUTE_NAME_KEYS = ["pickup_zone", "dropoff_zone"]


def tipped(tip: str = "tip_amount") -> Column:
    """True when a tip was recorded and is positive; a NULL tip is not a tip."""
    return F.coalesce(F.col(tip) > F.lit(0.0), F.lit(False))


def _keys_asc(keys: list[str]) -> list[Column]:
    return [F.asc_nulls_last(k) for k in keys]


def dropoff_zone_stats(prepared: DataFrame) -> DataFrame:
    """Per dropoff zone: tip and bill statistics shared by the tipping and fare reports."""
    return (prepared.groupBy(*DROPOFF_KEYS)
            .agg(F.avg("tip_amount").alias("avg_tip"),
                 F.count_if(tipped()).alias("total_tippers"),
                 F.count(F.lit(1)).alias("num_rows"),
                 F.avg("total_amount").alias("avg_fare")))


# grouping_id() of each grouping set over (dropoff_service_zone, dropoff_borough, dropoff_zone, pickup_zone):
# a set bit marks a column the set leaves out.
DROPOFF_SET_ID = 0b0001
ROUTE_SET_ID = 0b1100


def report_groups(prepared: DataFrame) -> DataFrame:
    """Dropoff-zone and zone-name-route statistics from one scan, as two grouping sets.

    ``set_id`` tells the rows apart: ``DROPOFF_SET_ID`` rows feed the tipping
    and fare reports, ``ROUTE_SET_ID`` rows the route report.  Each trip is
    expanded once per set before the partial aggregation, so the prepared
    table is read once for all three reports.
    """
    cols = [*DROPOFF_KEYS, "pickup_zone"]
    return (prepared.groupingSets([DROPOFF_KEYS, ROUTE_NAME_KEYS], *cols)
            .agg(F.avg("tip_amount").alias("avg_tip"),
                 F.count_if(tipped()).alias("total_tippers"),
                 F.count(F.lit(1)).alias("num_rows"),
                 F.avg("total_amount").alias("avg_fare"),
                 F.avg("trip_distance").alias("avg_distance"),
                 F.grouping_id().alias("set_id")))


# Columns that the reports average.
_AVERAGED = {"avg_tip": "tip_amount", "avg_fare": "total_amount", "avg_distance": "trip_distance"}


def report_sums(prepared: DataFrame) -> DataFrame:
    """The groups of ``report_groups`` with sums and counts, which add up over months."""
    cols = [*DROPOFF_KEYS, "pickup_zone"]
    sums = [part for name, column in _AVERAGED.items()
            for part in (F.sum(column).alias(f"{name}_sum"), F.count(column).alias(f"{name}_n"))]
    return (prepared.groupingSets([DROPOFF_KEYS, ROUTE_NAME_KEYS], *cols)
            .agg(F.count_if(tipped()).alias("total_tippers"), F.count(F.lit(1)).alias("num_rows"), *sums,
                 F.grouping_id().alias("set_id")))


def groups_from_sums(sums: DataFrame) -> DataFrame:
    """``report_groups`` over all trips behind the sums of several months."""
    averages = [F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(name) for name in _AVERAGED]
    return (sums.groupBy("set_id", *DROPOFF_KEYS, "pickup_zone")
            .agg(F.sum("total_tippers").alias("total_tippers"), F.sum("num_rows").alias("num_rows"), *averages))


def dropoff_stats_from_groups(groups: DataFrame) -> DataFrame:
    return (groups.where(F.col("set_id") == DROPOFF_SET_ID)
            .select(*DROPOFF_KEYS, "avg_tip", "total_tippers", "num_rows", "avg_fare"))


def route_popularity_from_groups(groups: DataFrame) -> DataFrame:
    return (groups.where(F.col("set_id") == ROUTE_SET_ID)
            .select(*ROUTE_NAME_KEYS, "avg_fare", "avg_tip", "avg_distance",
                    F.col("num_rows").alias("num_trips"))
            .orderBy(F.desc("num_trips"), *_keys_asc(ROUTE_NAME_KEYS)))


def zone_tipping_from_stats(stats: DataFrame, more_than: int = 10) -> DataFrame:
    return (stats.where(F.col("num_rows") > more_than)
            .select(*DROPOFF_KEYS, "avg_tip", "total_tippers", "num_rows",
                    (F.col("total_tippers") / F.col("num_rows")).alias("proportion_tipped"))
            .orderBy(F.desc("proportion_tipped"), *_keys_asc(DROPOFF_KEYS)))


def destination_fares_from_stats(stats: DataFrame) -> DataFrame:
    return (stats.select(*DROPOFF_KEYS, "avg_fare", F.col("num_rows").alias("num_trips"))
            .orderBy(F.desc("avg_fare"), *_keys_asc(DROPOFF_KEYS)))


def zone_tipping(prepared: DataFrame, more_than: int = 10) -> DataFrame:
    """How often and how much riders tip, per dropoff zone with more than ``more_than`` trips.

    ``avg_tip`` averages recorded tips, zeros included and NULLs skipped;
    ``num_rows`` counts every trip of the zone.  A NULL key is its own group.
    """
    return zone_tipping_from_stats(dropoff_zone_stats(prepared), more_than)


def destination_fares(prepared: DataFrame) -> DataFrame:
    """Mean billed total (``total_amount``) and trip count for every dropoff zone."""
    return destination_fares_from_stats(dropoff_zone_stats(prepared))


def route_popularity(prepared: DataFrame) -> DataFrame:
    """Trips and mean bill, tip and distance for every directed pair of zone names.

    Zones sharing a name merge; a NULL name is its own group.
    """
    return (prepared.groupBy(*ROUTE_NAME_KEYS)
            .agg(F.avg("total_amount").alias("avg_fare"),
                 F.avg("tip_amount").alias("avg_tip"),
                 F.avg("trip_distance").alias("avg_distance"),
                 F.count(F.lit(1)).alias("num_trips"))
            .orderBy(F.desc("num_trips"), *_keys_asc(ROUTE_NAME_KEYS)))


def top_routes(prepared: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most travelled pairs of zone names, numbered from 1.

    The limit is the point of the report: Spark plans it as a per-task top-k
    followed by a merge of at most ``top`` rows per task.
    """
    order = [F.desc("num_trips"), *_keys_asc(ROUTE_NAME_KEYS)]
    best = route_popularity(prepared).orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("route_rank"),
                       *ROUTE_NAME_KEYS, "num_trips", "avg_fare", "avg_tip", "avg_distance")


# DuckDB statements over a relation named ``prepared``.

ZONE_TIPPING_SQL = """
SELECT dropoff_service_zone, dropoff_borough, dropoff_zone,
       avg(tip_amount) AS avg_tip,
       count(*) FILTER (WHERE tip_amount > 0) AS total_tippers,
       count(*) AS num_rows,
       (count(*) FILTER (WHERE tip_amount > 0)) / count(*) AS proportion_tipped
FROM prepared
GROUP BY dropoff_service_zone, dropoff_borough, dropoff_zone
HAVING count(*) > 10
"""

DESTINATION_FARES_SQL = """
SELECT dropoff_service_zone, dropoff_borough, dropoff_zone,
       avg(total_amount) AS avg_fare, count(*) AS num_trips
FROM prepared
GROUP BY dropoff_service_zone, dropoff_borough, dropoff_zone
"""

ROUTE_POPULARITY_SQL = """
SELECT pickup_zone, dropoff_zone, avg(total_amount) AS avg_fare, avg(tip_amount) AS avg_tip,
       avg(trip_distance) AS avg_distance, count(*) AS num_trips
FROM prepared
GROUP BY pickup_zone, dropoff_zone
"""

TOP_ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY num_trips DESC, pickup_zone ASC NULLS LAST,
                                        dropoff_zone ASC NULLS LAST) AS INTEGER) AS route_rank,
       pickup_zone, dropoff_zone, num_trips, avg_fare, avg_tip, avg_distance
FROM ({ROUTE_POPULARITY_SQL})
ORDER BY route_rank
LIMIT 20
"""
