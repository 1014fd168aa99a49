"""Approximate statistics and sampling over prepared trips.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``) and
distinct counts its HyperLogLog++ sketch (``approx_count_distinct``): both
are partial aggregates, so each task summarises its rows into a fixed-size
sketch and a hot group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.time import duration_minutes
from tripweave.operators.conform import FLEETS

# Rank accuracy of the quantile sketch: the answer's rank lies within n / QUANTILE_ACCURACY,
# ten times tighter than the 1% the quantile reports promise.  Sketch size grows
# with this number, so it is kept no larger than that margin needs.
QUANTILE_ACCURACY = 1_000

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_fare_quantiles_by_zone(prepared: DataFrame,
                                  quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Exact trip count and approximate median, 90th and 99th percentile of billed totals per pickup zone."""
    q = F.percentile_approx("total_amount", list(quantiles), QUANTILE_ACCURACY)
    names = ["p50_total", "p90_total", "p99_total"]
    return (prepared.groupBy("PULocationID")
            .agg(F.count(F.lit(1)).alias("num_trips"), q.alias("_q"))
            .select("PULocationID", "num_trips",
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def approx_distinct_routes_per_day(prepared: DataFrame, method: str = "exact",
                                   rsd: float = DISTINCT_RSD) -> DataFrame:
    """Number of distinct directed zone-id routes used on each pickup date.

    ``method="exact"`` (the default) counts distinct (day, route) keys with a
    two-level aggregation: a partially aggregated ``groupBy`` on day and route,
    then a count per day.  Routes are pairs of lookup keys, so the shuffled
    keys are bounded by days times routes whatever the trip volume, and the
    answer has no error.  ``method="sketch"`` uses HyperLogLog++ instead,
    whose error is probabilistic (a few percent at a few hundred routes) and
    so cannot promise a fixed bound on every day.
    """
    day = F.to_date("pickup_datetime").alias("pickup_date")
    if method == "sketch":
        route = F.struct("PULocationID", "DOLocationID")
        return prepared.groupBy(day).agg(F.approx_count_distinct(route, rsd).alias("approx_routes"))
    if method != "exact":
        raise ValueError(f"unknown method {method!r}")
    return (prepared.select(day, "PULocationID", "DOLocationID").distinct()
            .groupBy("pickup_date").agg(F.count(F.lit(1)).alias("approx_routes")))


def approx_trip_duration_quantiles(prepared: DataFrame) -> DataFrame:
    """Exact count and approximate quartiles and 99th percentile of positive durations, per fleet."""
    minutes = duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    q = F.percentile_approx("minutes", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    names = ["p25_minutes", "p50_minutes", "p75_minutes", "p99_minutes"]
    return (prepared.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))
            .select("taxi_type", minutes.alias("minutes"))
            .groupBy("taxi_type")
            .agg(F.count(F.lit(1)).alias("num_trips"), q.alias("_q"))
            .select("taxi_type", "num_trips", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]))


def approx_top_routes(prepared: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent directed zone-id routes with their trip counts.

    Route ids are lookup keys, so there are at most (lookup size)^2 routes and
    a partially aggregated count is as small as a heavy-hitter sketch while
    being exact; the estimate therefore carries no error.
    """
    counts = (prepared.groupBy("PULocationID", "DOLocationID")
              .agg(F.count(F.lit(1)).alias("est_trips")))
    return counts.orderBy(F.desc("est_trips"), "PULocationID", "DOLocationID").limit(top)


def stratified_trip_sample(prepared: DataFrame, fraction: float = 0.01, seed: int = 42,
                           copies: str | None = None) -> DataFrame:
    """Keep each trip independently with probability ``fraction`` within every fleet.

    Repeated rows are drawn separately: copies are counted, and each draw hashes
    the row's values, the number of the copy and ``seed``.  The sample therefore
    depends on the rows and the seed alone, not on files, splits or order.

    ``copies`` names a column that already counts them, for rows that are distinct.
    """
    columns = [F.col(f"`{c}`") for c in prepared.columns if c != copies]
    counted = prepared if copies else prepared.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    draws = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(copies or "_copies"))))
    draw = F.pmod(F.xxhash64(F.lit(seed), "_copy", *columns), F.lit(1_000_000_000))
    return (draws.where(F.col("taxi_type").isin(*FLEETS) & (draw < F.lit(int(fraction * 1_000_000_000))))
            .select(*columns))


# DuckDB statements over a relation named ``prepared``, for the exact methods above.

DISTINCT_ROUTES_PER_DAY_SQL = """
SELECT pickup_date, count(*) AS approx_routes
FROM (SELECT DISTINCT CAST(pickup_datetime AS DATE) AS pickup_date, PULocationID, DOLocationID FROM prepared)
GROUP BY pickup_date
"""

TOP_ROUTE_COUNTS_SQL = """
SELECT PULocationID, DOLocationID, count(*) AS est_trips
FROM prepared GROUP BY PULocationID, DOLocationID
ORDER BY est_trips DESC, PULocationID, DOLocationID
LIMIT 20
"""
