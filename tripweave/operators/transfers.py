"""Direct routes that typically take longer than a way over other zones.

Typical times are exact medians per route.  The least time over any chain of routes
comes from joining the table of best times with itself: each step doubles the length
of the chains it covers, so few steps reach every chain.  The table has at most one row
per pair of zones, however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.rows import equal_rows_together
from tripweave.functions.time import duration_micros
from tripweave.workspace import checkpoint_root

# Zone ids of known places; higher ids stand for unknown ones.
LAST_ZONE = 263


def typical_legs(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Median seconds of each directed pair of different known zones with ``min_trips`` trips or more.

    Exact repeats of a trip count once; trips that don't end after they start don't count.
    """
    seconds = duration_micros(F.col("pickup_datetime"), F.col("dropoff_datetime")) / 1_000_000
    counted = trips.where(F.col("PULocationID").between(1, LAST_ZONE) & F.col("DOLocationID").between(1, LAST_ZONE)
                          & (F.col("PULocationID") != F.col("DOLocationID"))
                          & (F.col("dropoff_datetime") > F.col("pickup_datetime")))
    return (equal_rows_together(counted).distinct().groupBy("PULocationID", "DOLocationID")
            .agg(F.median(seconds).alias("direct_seconds"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_trips).drop("n"))


def least_times(legs: DataFrame) -> DataFrame:
    """``src``, ``dst`` and the least ``seconds`` of any chain of the positive ``legs`` (same columns)."""
    checkpoint_root(legs.sparkSession)
    best = legs
    while True:
        onward = best.select(F.col("src").alias("via"), F.col("dst").alias("end"), F.col("seconds").alias("more"))
        chains = (best.join(onward, best["dst"] == onward["via"]).where(F.col("src") != F.col("end"))
                  .select("src", F.col("end").alias("dst"), (F.col("seconds") + F.col("more")).alias("seconds"),
                          F.lit(None).cast("double").alias("before")))
        step = (best.select("src", "dst", "seconds", F.col("seconds").alias("before")).unionByName(chains)
                .groupBy("src", "dst").agg(F.min("seconds").alias("seconds"), F.max("before").alias("before"))
                .checkpoint())
        best = step.drop("before")
        if step.where(F.col("before").isNull() | (F.col("seconds") < F.col("before"))).isEmpty():
            return best


def faster_by_transfer(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Legs that some chain of two or more other legs beats, without time for changing, and its time."""
    checkpoint_root(trips.sparkSession)
    legs = typical_legs(trips, min_trips).checkpoint()
    best = least_times(legs.toDF("src", "dst", "seconds")).toDF("PULocationID", "DOLocationID", "best_seconds")
    return (legs.join(best, ["PULocationID", "DOLocationID"])
            .where(F.col("best_seconds") < F.col("direct_seconds")))
