"""Watching the feeds, the prepared table and the streets: column profiles, table changes, traffic and sharing.

All of these aggregate inside each task before they shuffle. Windows run over
aggregates whose size is bounded by the calendar and the lookup, not by trips.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripweave.functions.rows import equal_rows_together
from tripweave.functions.time import MICROS_PER_MINUTE, duration_micros, month_label
from tripweave.operators.routes import ROUTE_KEYS, duration_stats
from tripweave.schemas import GREEN_SCHEMA, YELLOW_SCHEMA

# Zone ids that name a real area; the others are catch-alls or unknown.
FIRST_AREA, LAST_AREA = 1, 263


def raw_feed_profile(yellow_raw: DataFrame, green_raw: DataFrame) -> DataFrame:
    """One row per fleet, delivering month and column: NULLs, and the range and mean of its values.

    A column that goes missing or changes its meaning shows here before the
    cleanup drops its trips.  Each fleet is read once.
    """
    return _profile(yellow_raw, "yellow").unionByName(_profile(green_raw, "green"))


def _profile(raw: DataFrame, tag: str) -> DataFrame:
    def measures(field: T.StructField):
        column = F.col(f"`{field.name}`")
        number = column if isinstance(field.dataType, T.NumericType) else F.lit(None).cast("double")
        time = column if isinstance(field.dataType, T.TimestampNTZType) else F.lit(None).cast("timestamp_ntz")
        return F.struct(F.lit(field.name).alias("column_name"), F.count_if(column.isNull()).alias("num_null"),
                        F.min(number).cast("double").alias("min_value"), F.max(number).cast("double").alias("max_value"),
                        F.avg(number).alias("mean_value"), F.min(time).alias("first_time"), F.max(time).alias("last_time"))

    columns = [measures(field) for field in raw.schema.fields if field.name != "file_month"]
    return (raw.groupBy("file_month").agg(F.count(F.lit(1)).alias("num_rows"), F.array(*columns).alias("columns"))
            .select("file_month", "num_rows", F.inline("columns"))
            .select(F.lit(tag).alias("taxi_type"), "file_month", "column_name", "num_rows", "num_null",
                    "min_value", "max_value", "mean_value", "first_time", "last_time"))


def table_changes(before: DataFrame, after: DataFrame, parts: tuple[str, ...] = ()) -> DataFrame:
    """Distinct rows whose number of copies differs between two versions of a table.

    ``copies_before`` and ``copies_after`` count them, 0 if absent; NULL equals
    NULL.  A changed value shows as one row gone and another come.

    ``parts`` names columns with few values, such as those a table is partitioned
    by.  Parts whose rows have the same number and the same 128-bit checksum in both
    versions are equal; only rows of the others are shuffled and compared.
    """
    sides = [frame.select(*before.columns, F.lit(old).cast("long").alias("copies_before"),
                          F.lit(1 - old).cast("long").alias("copies_after"))
             for frame, old in ((before, 1), (after, 0))]
    both = sides[0].unionByName(sides[1])
    if parts:
        both = _rows_of_changed_parts(both, before.columns, parts)
    return (equal_rows_together(both).groupBy(*before.columns)
            .agg(F.sum("copies_before").alias("copies_before"), F.sum("copies_after").alias("copies_after"))
            .where("copies_before <> copies_after"))


def _rows_of_changed_parts(both: DataFrame, columns: list[str], parts: tuple[str, ...]) -> DataFrame:
    """Rows of the parts in which the two versions' checksums differ."""
    sign = F.col("copies_after") - F.col("copies_before")
    # The hash passes over NULLs, so where they stand is hashed too.
    values = [*(F.col(c).isNull() for c in columns), *(F.col(c) for c in columns)]
    hashes = [F.xxhash64(F.lit(seed), *values) for seed in (1, 2)]
    # Sums of half hashes can't overflow.
    halves = [half for h in hashes for half in (F.shiftright(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    sums = {f"_sum{i}": F.sum(sign * number) for i, number in enumerate([F.lit(1), *halves])}
    changed = (both.groupBy(*parts).agg(*(total.alias(name) for name, total in sums.items()))
               .where(" OR ".join(f"{name} <> 0" for name in sums))
               .select(*(F.col(c).alias(f"_changed_{c}") for c in parts)))
    same_part = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_changed_{c}")) for c in parts))
    return both.join(F.broadcast(changed), same_part, "left_semi")


def congestion_surcharge_coverage(trips: DataFrame) -> DataFrame:
    """Share of trips per fleet, pickup month and dropoff borough that carry a congestion surcharge.

    ``trips`` should still hold those sent without a surcharge.
    """
    surcharge = F.col("congestion_surcharge")
    return (trips.groupBy("taxi_type", month_label(F.col("pickup_datetime")).alias("month"), "dropoff_borough")
            .agg(F.count(F.lit(1)).alias("num_trips"), F.count_if(surcharge > 0).alias("num_charged"),
                 F.count_if(surcharge.isNull()).alias("num_missing"))
            .withColumn("charged_share", F.col("num_charged") / F.col("num_trips")))


def trip_time_by_weekday_and_hour(prepared: DataFrame) -> DataFrame:
    """Median trip minutes per pickup borough, ISO weekday and hour, over positive durations."""
    pickup = F.col("pickup_datetime")
    timed = prepared.select("pickup_borough", (F.weekday(pickup) + 1).alias("weekday"), F.hour(pickup).alias("hour"),
                            "pickup_datetime", "dropoff_datetime")
    keys = ["pickup_borough", "weekday", "hour"]
    return duration_stats(timed, keys).select(*keys, "num_trips", "median_minutes")


def shared_ride_potential(trips: DataFrame, max_gap_minutes: int = 5) -> DataFrame:
    """Rides each route would save if trips starting close together were shared two by two.

    Repeated records count as one trip.  In order of pickup, a route's trips fall
    into runs without a gap above ``max_gap_minutes``; trips of different runs can
    never share, and a run of n trips gives n // 2 pairs of neighbours, which is
    the most there can be.  Runs are found within each day first, where they
    start more than a gap apart, so a day has few however many trips it holds;
    a second pass joins runs across midnight.
    """
    limit = max_gap_minutes * MICROS_PER_MINUTE
    areas = F.col("PULocationID").between(FIRST_AREA, LAST_AREA) & F.col("DOLocationID").between(FIRST_AREA, LAST_AREA)
    starts = (equal_rows_together(trips.where(areas)).distinct()
              .groupBy(*ROUTE_KEYS, F.col("pickup_datetime").cast("date").alias("day"), F.col("pickup_datetime").alias("first"))
              .agg(F.count(F.lit(1)).alias("n")).withColumn("last", F.col("first")))

    def joined(parts: DataFrame, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("first")
        gap = duration_micros(F.lag("last").over(order), F.col("first"))
        return (parts.withColumn("opens", F.when(gap <= limit, 0).otherwise(1))
                .withColumn("run", F.sum("opens").over(order))
                .groupBy(*keys, "run")
                .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")).drop("run"))

    runs = joined(joined(starts, [*ROUTE_KEYS, "day"]), ROUTE_KEYS)
    return (runs.groupBy(*ROUTE_KEYS)
            .agg(F.sum("n").alias("num_trips"), F.sum(F.floor(F.col("n") / 2)).alias("rides_saved"))
            .withColumn("saved_share", F.col("rides_saved") / F.col("num_trips")))


# DuckDB statements over views yellow_trips and green_trips, or a relation named ``prepared``.

def _profile_sql(table: str, tag: str, schema: T.StructType) -> str:
    parts = []
    for field in schema.fields:
        if field.name == "file_month":
            continue
        number = field.name if isinstance(field.dataType, T.NumericType) else "CAST(NULL AS DOUBLE)"
        time = field.name if isinstance(field.dataType, T.TimestampNTZType) else "CAST(NULL AS TIMESTAMP)"
        parts.append(f"""
SELECT '{tag}' AS taxi_type, file_month, '{field.name}' AS column_name, count(*) AS num_rows,
       count(*) - count({field.name}) AS num_null, CAST(min({number}) AS DOUBLE) AS min_value,
       CAST(max({number}) AS DOUBLE) AS max_value, avg({number}) AS mean_value,
       min({time}) AS first_time, max({time}) AS last_time
FROM {table} GROUP BY file_month""")
    return " UNION ALL ".join(parts)


RAW_FEED_PROFILE_SQL = (_profile_sql("yellow_trips", "yellow", YELLOW_SCHEMA) + " UNION ALL "
                        + _profile_sql("green_trips", "green", GREEN_SCHEMA))

CONGESTION_SURCHARGE_COVERAGE_SQL = """
SELECT taxi_type, strftime(pickup_datetime, '%Y-%m') AS month, dropoff_borough, count(*) AS num_trips,
       count(*) FILTER (congestion_surcharge > 0) AS num_charged,
       count(*) FILTER (congestion_surcharge IS NULL) AS num_missing,
       count(*) FILTER (congestion_surcharge > 0) / count(*) AS charged_share
FROM prepared GROUP BY ALL
"""

TRIP_TIME_BY_WEEKDAY_AND_HOUR_SQL = """
SELECT pickup_borough, CAST(isodow(pickup_datetime) AS INTEGER) AS weekday, CAST(hour(pickup_datetime) AS INTEGER) AS hour,
       count(*) AS num_trips,
       median(date_diff('microsecond', pickup_datetime, dropoff_datetime)) / 60000000.0 AS median_minutes
FROM prepared WHERE dropoff_datetime > pickup_datetime GROUP BY ALL
"""

SHARED_RIDE_POTENTIAL_SQL = """
WITH t AS (SELECT DISTINCT * FROM prepared WHERE PULocationID BETWEEN 1 AND 263 AND DOLocationID BETWEEN 1 AND 263),
o AS (SELECT PULocationID, DOLocationID, pickup_datetime,
             CASE WHEN pickup_datetime - lag(pickup_datetime) OVER (PARTITION BY PULocationID, DOLocationID
                                                                    ORDER BY pickup_datetime) <= INTERVAL 5 MINUTE
                  THEN 0 ELSE 1 END AS opens
      FROM t),
r AS (SELECT *, sum(opens) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY pickup_datetime) AS run FROM o),
n AS (SELECT PULocationID, DOLocationID, run, count(*) AS n FROM r GROUP BY ALL)
SELECT PULocationID, DOLocationID, CAST(sum(n) AS BIGINT) AS num_trips, CAST(sum(n // 2) AS BIGINT) AS rides_saved,
       sum(n // 2) / sum(n) AS saved_share
FROM n GROUP BY ALL
"""
