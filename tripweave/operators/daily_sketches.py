"""One small summary per day, from which any range of dates is answered without reading trips again.

A day's row holds its trip count and two mergeable sketches: a KLL sketch of billed
totals and a HyperLogLog sketch of routes.  Their size is set by the accuracies below,
not by the day's trips, and a new day only adds a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values a quantile sketch keeps at its top level: ranks are off by about 0.7%.
QUANTILE_K = 400
# Base-2 logarithm of the buckets of a distinct-count sketch: counts are off by about 0.8%.
DISTINCT_LOG_K = 14


def daily_sketches(prepared: DataFrame) -> DataFrame:
    """One row per date of pickup: ``day``, ``num_trips`` and the sketches ``totals`` and ``routes``."""
    return (prepared.groupBy(F.to_date("pickup_datetime").alias("day"))
            .agg(F.count(F.lit(1)).alias("num_trips"),
                 F.kll_sketch_agg_double("total_amount", F.lit(QUANTILE_K)).alias("totals"),
                 F.hll_sketch_agg(F.concat_ws(" ", "PULocationID", "DOLocationID"), DISTINCT_LOG_K).alias("routes")))


def trailing_range_summary(daily: DataFrame, last_day: str, lengths: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Trips, median and 90% billed total and distinct routes of the days up to each date.

    ``daily`` holds the rows of ``daily_sketches``.  There is one row per end date up to
    ``last_day`` and length in ``lengths`` whose range has trips.  Each saved row is sent
    to the ranges that it lies in, so the work depends on the number of days alone.
    """
    def ranges_of(length: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(length - 1)), lambda ahead: F.struct(
            F.date_add("day", ahead).alias("end_date"), F.lit(length).alias("days")))

    ranges = F.flatten(F.array(*map(ranges_of, lengths)))
    merged = (daily.select("*", F.inline(ranges)).where(F.col("end_date") <= F.lit(last_day).cast("date"))
              .groupBy("end_date", "days")
              .agg(F.sum("num_trips").alias("num_trips"), F.kll_merge_agg_double("totals").alias("totals"),
                   F.hll_union_agg("routes").alias("routes")))
    return merged.select("end_date", "days", "num_trips",
                         F.kll_sketch_get_quantile_double("totals", F.lit(0.5)).alias("p50_total"),
                         F.kll_sketch_get_quantile_double("totals", F.lit(0.9)).alias("p90_total"),
                         F.hll_sketch_estimate("routes").alias("approx_routes"))
