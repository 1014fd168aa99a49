"""The cleanup job: conform both fleets, drop invalid rows, union, attach zones, write.

The whole job is one lazy plan and one write.  Charge and window rules are a
single filter under the conforming projection, so they reach the Parquet
scans as pushed filters; the zone lookup is joined twice with a size-checked
broadcast, so the trips are never shuffled.  Raw counts come from Parquet
metadata (a count reads no column), and the prepared count is observed on the
frame being written instead of running the pipeline a second time.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripweave.functions.predicates import DayWindow, parse_day_window
from tripweave.functions.rows import equal_rows_together
from tripweave.operators.audit import label_rejections, rejected_trips
from tripweave.operators.conform import GREEN, YELLOW, FleetSpec, conform, union_fleets
from tripweave.operators.enrich import (
    MAX_BROADCAST_ROWS,
    ROLES,
    attach_zones,
    fits_broadcast,
    join_statistics,
    zone_matches,
)
from tripweave.operators.quality import clean
from tripweave.schemas import PREPARED_COLUMNS
from tripweave.sources.landing import unsorted_writes
from tripweave.sources.layout import TripTables
from tripweave.sources.trips import read_green_trips, read_yellow_trips
from tripweave.sources.zones import read_zone_lookup

log = logging.getLogger(__name__)

# The calendar year the trip files cover.
DEFAULT_START = "2022-01-01"
DEFAULT_END = "2022-12-31"


def default_window() -> DayWindow:
    return parse_day_window(DEFAULT_START, DEFAULT_END)


def clean_fleet(raw: DataFrame, spec: FleetSpec, window: DayWindow, missing_ok: bool = False) -> DataFrame:
    """Conform one fleet, then keep rows with valid charges and times inside ``window``."""
    return clean(conform(raw, spec), window, missing_ok=missing_ok)


def prepare_trips(yellow_raw: DataFrame, green_raw: DataFrame, zones: DataFrame,
                  window: DayWindow, max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                  keep: tuple[str, ...] = (), missing_ok: bool = False) -> DataFrame:
    """Prepared trips: both fleets cleaned, unioned by name, with pickup and dropoff zones.

    ``keep`` names raw columns that the cleanup usually drops, to have them last.
    ``missing_ok`` also keeps trips with a NULL charge.
    """
    yellow, green = (replace(spec, drops=tuple(c for c in spec.drops if c not in keep)) for spec in (YELLOW, GREEN))
    combined = union_fleets(clean_fleet(yellow_raw, yellow, window, missing_ok),
                            clean_fleet(green_raw, green, window, missing_ok))
    enriched = attach_zones(combined, zones, max_broadcast_rows=max_broadcast_rows)
    extra = [c for c in enriched.columns if c not in PREPARED_COLUMNS]
    return enriched.select(*PREPARED_COLUMNS, *extra)


def distinct_prepared_trips(yellow_raw: DataFrame, green_raw: DataFrame, zones: DataFrame,
                            window: DayWindow) -> DataFrame:
    """Prepared trips with exact repeats collapsed to one row, deduplicated before the joins.

    Joining distinct cleaned trips to a distinct parsed lookup yields distinct
    enriched rows (each output row is fixed by its trip and its lookup rows),
    so the shuffle that removes repeats carries the narrower cleaned rows and
    the zone joins stay map-side.
    """
    combined = union_fleets(clean_fleet(yellow_raw, YELLOW, window),
                            clean_fleet(green_raw, GREEN, window))
    enriched = attach_zones(equal_rows_together(combined).distinct(), zones, distinct_lookup=True)
    extra = [c for c in enriched.columns if c not in PREPARED_COLUMNS]
    return enriched.select(*PREPARED_COLUMNS, *extra)


def counted_prepared_trips(yellow_raw: DataFrame, green_raw: DataFrame, zones: DataFrame,
                           window: DayWindow) -> DataFrame:
    """Distinct prepared trips and, last, how many ``copies`` of each there are; counted before the joins.

    As in ``distinct_prepared_trips``, the shuffle carries no zone names.
    """
    combined = union_fleets(clean_fleet(yellow_raw, YELLOW, window),
                            clean_fleet(green_raw, GREEN, window))
    counted = equal_rows_together(combined).groupBy(*combined.columns).agg(F.count(F.lit(1)).alias("copies"))
    enriched = attach_zones(counted, zones, copies="copies")
    extra = [c for c in enriched.columns if c not in (*PREPARED_COLUMNS, "copies")]
    return enriched.select(*PREPARED_COLUMNS, *extra, "copies")


def delivered_months_of(yellow_raw: DataFrame, green_raw: DataFrame) -> list[str]:
    """Delivering months present in either feed, oldest first; reads only ``file_month``."""
    months = (yellow_raw.select("file_month").union(green_raw.select("file_month"))
              .distinct().where(F.col("file_month").isNotNull()))
    return sorted(r["file_month"] for r in months.collect())


def read_sources(spark: SparkSession, tables: TripTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_yellow_trips(spark, tables.yellow, tables.nested),
            read_green_trips(spark, tables.green, tables.nested),
            read_zone_lookup(spark, tables.zones))


def prepared_trips(spark: SparkSession, tables: TripTables,
                   start: str = DEFAULT_START, end: str = DEFAULT_END, keep: tuple[str, ...] = (),
                   missing_ok: bool = False) -> DataFrame:
    """The prepared-trip plan over raw files, without writing it."""
    window = parse_day_window(start, end)
    return prepare_trips(*read_sources(spark, tables), window, keep=keep, missing_ok=missing_ok)


@dataclass(frozen=True)
class CleanupCounts:
    """Row counts the cleanup records, so silent row loss is visible."""

    raw_yellow: int
    raw_green: int
    prepared: int


def count_rows(**frames: DataFrame) -> dict[str, int]:
    """Row counts of several frames in one Spark job (a count of a Parquet scan reads only metadata)."""
    parts = [frame.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
             for name, frame in frames.items()]
    return {r["name"]: r["n"] for r in reduce(DataFrame.unionAll, parts).collect()}


def record_row_counts(spark: SparkSession, counts: CleanupCounts, prepared_path: str) -> None:
    """Write ``counts`` beside the prepared table, in place of earlier ones."""
    (spark.createDataFrame(list(asdict(counts).items()), "stage string, num_rows bigint")
     .coalesce(1).write.mode("overwrite").parquet(f"{prepared_path}/_row_counts"))


def trip_cleanup_job(spark: SparkSession, tables: TripTables, output_path: str,
                     start: str = DEFAULT_START, end: str = DEFAULT_END,
                     partition_by: Iterable[str] = ()) -> CleanupCounts:
    """Write the prepared trip table to ``output_path``, replacing earlier output.

    The window is validated before anything is read or written.  A rerun
    after a stop replaces whatever partial output was left, and the row counts
    are written beside the data in ``<output_path>/_row_counts`` (a folder
    Parquet readers skip).
    """
    window = parse_day_window(start, end)
    yellow, green, zones = read_sources(spark, tables)
    prepared = prepare_trips(yellow, green, zones, window)
    observed = Observation("prepared_rows")
    with unsorted_writes(spark):
        (prepared.observe(observed, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").partitionBy(*partition_by).parquet(output_path))
    raw = count_rows(yellow=yellow, green=green)
    counts = CleanupCounts(raw_yellow=raw["yellow"], raw_green=raw["green"],
                           prepared=int(observed.get["rows"]))
    log.info("cleanup row counts: %s", counts)
    record_row_counts(spark, counts, output_path)
    return counts


def stage_row_counts(yellow_raw: DataFrame, green_raw: DataFrame, zones: DataFrame,
                     window: DayWindow) -> DataFrame:
    """Rows at each stage of the cleanup, as one small table.

    Raw counts come from file metadata.  Both cleaned counts and the prepared
    count come from one pass over the cleaned trips: a trip becomes as many
    prepared rows as its pickup matches times its dropoff matches in the lookup.
    """
    trips = union_fleets(clean_fleet(yellow_raw, YELLOW, window), clean_fleet(green_raw, GREEN, window))
    matches = zone_matches(zones)
    small = fits_broadcast(matches)
    counted = trips.select("taxi_type", *(foreign_key for foreign_key, _ in ROLES))
    for foreign_key, prefix in ROLES:
        side = matches.select(F.col("zone_key").alias(foreign_key), F.col("matches").alias(prefix))
        counted = join_statistics(counted, side, [foreign_key], small, "left")
    rows = F.coalesce(F.sum(F.col("pickup") * F.col("dropoff")), F.lit(0))
    cleaned = counted.agg(F.count_if(F.col("taxi_type") == "yellow").alias("clean_yellow"),
                          F.count_if(F.col("taxi_type") == "green").alias("clean_green"), rows.alias("prepared"))
    raw = [frame.agg(F.count(F.lit(1)).alias("num_rows")).select(F.lit(name).alias("stage"), "num_rows")
           for name, frame in (("raw_yellow", yellow_raw), ("raw_green", green_raw))]
    return reduce(DataFrame.unionAll, [*raw, cleaned.unpivot([], cleaned.columns, "stage", "num_rows")])


# ---------------------------------------------------------------------------
# DuckDB statements of the same results over views yellow_trips, green_trips
# and taxi_zones, used by the tests as an independent implementation.

# The lookup with its key parsed as the joins read it.
ZONE_KEYS_SQL = """
SELECT CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(LocationID) AS BIGINT) END AS zone_key,
       Borough, Zone, service_zone
FROM taxi_zones
"""

# Both fleets conformed to the common trip schema, nothing filtered.
CONFORMED_YELLOW_SQL = """
SELECT VendorID, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, trip_distance, PULocationID, DOLocationID, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       airport_fee, file_month, 'yellow' AS taxi_type, CAST(0.0 AS DOUBLE) AS ehail_fee
FROM yellow_trips
"""

CONFORMED_GREEN_SQL = """
SELECT VendorID, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, trip_distance, PULocationID, DOLocationID, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       CAST(0.0 AS DOUBLE) AS airport_fee, file_month, 'green' AS taxi_type,
       coalesce(ehail_fee, CAST(0.0 AS DOUBLE)) AS ehail_fee
FROM green_trips
"""

# The charge rule over a conformed row.
CHARGES_VALID_SQL = " AND ".join(
    f"coalesce({c} >= 0, false)" for c in
    ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
     "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee"])

# The window rule over a conformed row, default window.
TIMES_IN_WINDOW_SQL = (
    "coalesce(pickup_datetime BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2022-12-31 23:59:59'"
    " AND dropoff_datetime BETWEEN TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2022-12-31 23:59:59',"
    " false)")

CLEAN_YELLOW_SQL = (f"SELECT * FROM ({CONFORMED_YELLOW_SQL}) "
                    f"WHERE {CHARGES_VALID_SQL} AND {TIMES_IN_WINDOW_SQL}")
CLEAN_GREEN_SQL = (f"SELECT * FROM ({CONFORMED_GREEN_SQL}) "
                   f"WHERE {CHARGES_VALID_SQL} AND {TIMES_IN_WINDOW_SQL}")
CLEAN_TRIPS_SQL = f"{CLEAN_YELLOW_SQL} UNION ALL {CLEAN_GREEN_SQL}"

# Prepared trips with the default window.
PREPARED_TRIPS_SQL = f"""
WITH zk AS ({ZONE_KEYS_SQL}), c AS ({CLEAN_TRIPS_SQL})
SELECT c.*, p.Borough AS pickup_borough, p.Zone AS pickup_zone, p.service_zone AS pickup_service_zone,
       d.Borough AS dropoff_borough, d.Zone AS dropoff_zone, d.service_zone AS dropoff_service_zone
FROM c JOIN zk p ON p.zone_key = c.PULocationID JOIN zk d ON d.zone_key = c.DOLocationID
"""

# The same with trips that lack a charge.
TRIPS_WITH_MISSING_CHARGES_SQL = PREPARED_TRIPS_SQL.replace(">= 0, false)", ">= 0, true)")


def over_prepared(body_sql: str, prepared_sql: str = PREPARED_TRIPS_SQL) -> str:
    """Wrap a statement reading a relation named ``prepared`` so it runs over raw tables."""
    body = body_sql.strip()
    if body[:5].upper() == "WITH ":
        return f"WITH prepared AS ({prepared_sql}), {body[5:]}"
    return f"WITH prepared AS ({prepared_sql}) {body}"


STAGE_ROW_COUNTS_SQL = f"""
SELECT 'raw_yellow' AS stage, count(*) AS num_rows FROM yellow_trips
UNION ALL SELECT 'raw_green', count(*) FROM green_trips
UNION ALL SELECT 'clean_yellow', count(*) FROM ({CLEAN_YELLOW_SQL})
UNION ALL SELECT 'clean_green', count(*) FROM ({CLEAN_GREEN_SQL})
UNION ALL SELECT 'prepared', count(*) FROM ({PREPARED_TRIPS_SQL})
"""

NON_NEGATIVE_SQL = (f"SELECT * FROM ({CONFORMED_YELLOW_SQL} UNION ALL {CONFORMED_GREEN_SQL}) "
                    f"WHERE {CHARGES_VALID_SQL}")
IN_WINDOW_SQL = (f"SELECT * FROM ({CONFORMED_YELLOW_SQL} UNION ALL {CONFORMED_GREEN_SQL}) "
                 f"WHERE {TIMES_IN_WINDOW_SQL}")

# Cleaned trips with only the pickup zone attached.
PICKUP_ZONE_SQL = f"""
WITH zk AS ({ZONE_KEYS_SQL}), c AS ({CLEAN_TRIPS_SQL})
SELECT c.*, p.Borough AS pickup_borough, p.Zone AS pickup_zone, p.service_zone AS pickup_service_zone
FROM c JOIN zk p ON p.zone_key = c.PULocationID
"""


@dataclass(frozen=True)
class QuarantinePaths:
    prepared: str
    rejected: str


def cleanup_with_quarantine(spark: SparkSession, tables: TripTables, prepared_path: str,
                            rejected_path: str, start: str = DEFAULT_START,
                            end: str = DEFAULT_END) -> QuarantinePaths:
    """Write the prepared table and, beside it, every dropped raw trip with the first rule it fails.

    Every raw row ends up in exactly one of the two outputs (a row matching a
    lookup key listed twice appears twice in the prepared table, as in the
    plain cleanup).  The prepared table is the same as ``trip_cleanup_job``'s.
    """
    window = parse_day_window(start, end)
    yellow, green, zones = read_sources(spark, tables)
    labelled = label_rejections(yellow, green, zones, window)
    rejected_trips(labelled).write.mode("overwrite").parquet(rejected_path)
    prepare_trips(yellow, green, zones, window).write.mode("overwrite").parquet(prepared_path)
    return QuarantinePaths(prepared=prepared_path, rejected=rejected_path)
