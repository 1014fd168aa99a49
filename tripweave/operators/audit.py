"""Data-quality audits of the raw feeds, the zone lookup and the prepared table.

Raw-feed audits work on both fleets tagged and reduced to the columns they
need.  Duplicate detection groups by every column with a map-side partial
step, so a record repeated a huge number of times collapses inside each task
before the shuffle.  Refund matching groups by the trip's identity instead of
joining refunds to all trips, so it needs one shuffle of pre-aggregated rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripweave.functions.keys import zone_key
from tripweave.functions.predicates import DayWindow, charges_valid, times_in_window
from tripweave.functions.time import MICROS_PER_DAY, duration_micros, month_start
from tripweave.operators.conform import FLEETS, GREEN, YELLOW, conform, union_fleets
from tripweave.operators.enrich import fits_broadcast, flag_known, known_zone_keys
from tripweave.operators.quality import first_failed_rule
from tripweave.schemas import CHECKED_CHARGES, TRIP_COLUMNS

# The two timestamps of each raw feed.
PICKUP_COLUMN = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}
DROPOFF_COLUMN = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime"}

# Charges that add up to the billed total, per fleet.
CHARGE_COMPONENTS = {
    "yellow": ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
               "improvement_surcharge", "congestion_surcharge", "airport_fee"],
    "green": ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
              "improvement_surcharge", "congestion_surcharge", "ehail_fee"],
}

# Largest difference between the billed total and the sum of charges still treated as equal.
CHARGE_SUM_TOLERANCE = 0.005


def _count() -> Column:
    return F.count(F.lit(1))


def _tagged(yellow_raw: DataFrame, green_raw: DataFrame, select) -> DataFrame:
    """Apply ``select(frame, tag)`` to each raw fleet and stack the results."""
    parts = [select(frame, tag) for tag, frame in (("yellow", yellow_raw), ("green", green_raw))]
    return reduce(DataFrame.unionByName, parts)


# --- rejected rows ---------------------------------------------------------

def label_rejections(yellow_raw: DataFrame, green_raw: DataFrame, zones: DataFrame,
                     window: DayWindow) -> DataFrame:
    """Conformed trips of both fleets with ``reason``: the first cleanup rule each fails, or NULL.

    Zone membership is tested against the distinct parsed lookup keys, so a
    key listed twice does not duplicate trips here.
    """
    trips = union_fleets(conform(yellow_raw, YELLOW), conform(green_raw, GREEN))
    keys = known_zone_keys(zones)
    small = fits_broadcast(keys)
    flagged = flag_known(trips, keys, "PULocationID", "_pickup_known", small)
    flagged = flag_known(flagged, keys, "DOLocationID", "_dropoff_known", small)
    reason = first_failed_rule(flagged, window, F.col("_pickup_known"), F.col("_dropoff_known"))
    return flagged.withColumn("reason", reason).drop("_pickup_known", "_dropoff_known")


def rejected_trips(labelled: DataFrame) -> DataFrame:
    """Rows the cleanup drops, with their reason, values as conformed."""
    return labelled.where(F.col("reason").isNotNull()).select(*TRIP_COLUMNS, "reason")


def rejection_summary(rejected: DataFrame) -> DataFrame:
    """Dropped rows per fleet, delivering month and reason."""
    return rejected.groupBy("taxi_type", "file_month", "reason").agg(_count().alias("num_rows"))


def vendor_quality_by_month(labelled: DataFrame) -> DataFrame:
    """Share of each vendor's raw records the cleanup rejects, per fleet and delivering month."""
    return (labelled.groupBy("taxi_type", "VendorID", "file_month")
            .agg(_count().alias("num_rows"),
                 F.count_if(F.col("reason").isNotNull()).alias("num_rejected"))
            .withColumn("reject_share", F.col("num_rejected").cast("double") / F.col("num_rows")))


def unmatched_location_ids(cleaned: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone ids on cleaned trips the lookup cannot resolve, per role, with the trips each loses.

    Ids are counted first (one row per role and id per task), then the few
    resulting rows are anti-joined with the lookup keys; a NULL id never
    matches and is reported as its own row.
    """
    roles = F.array(F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("location_id")),
                    F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("location_id")))
    per_id = (cleaned.select(F.inline(roles))
              .groupBy("role", "location_id").agg(_count().alias("num_trips")))
    keys = known_zone_keys(zones)
    keys = F.broadcast(keys) if fits_broadcast(keys) else keys
    return per_id.join(keys, per_id["location_id"] == keys["zone_key"], "left_anti")


# --- lookup audit ----------------------------------------------------------

def _blank(c: Column) -> Column:
    return c.isNull() | c.rlike(r"^\s*$")


def zone_lookup_audit(zones: DataFrame) -> DataFrame:
    """One row per (lookup row, issue) for problems in the hand-kept lookup.

    Issues: a key that is not an integer, an integer key not in plain form,
    an integer key on more than one row, a missing or untrimmed zone name, a
    name shared with another key, and a missing borough or service zone.
    The lookup is a dimension table of a few hundred rows that does not grow
    with the trips, so the per-key and per-name counts use windows.
    """
    key = zone_key(F.col("LocationID"))
    with_key = zones.withColumn("_key", key)
    by_key = Window.partitionBy("_key")
    by_name = Window.partitionBy("Zone")
    rows = (with_key
            .withColumn("_key_rows", F.when(F.col("_key").isNotNull(), F.count(F.lit(1)).over(by_key)))
            .withColumn("_name_keys", F.when(F.col("Zone").isNotNull(),
                                             F.size(F.collect_set("_key").over(by_name)))))
    own = F.when(F.col("_key").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    issues = F.array(
        F.when(F.col("_key").isNull(), F.lit("key_not_integer")),
        F.when(F.col("_key").isNotNull() & (F.col("LocationID") != F.col("_key").cast("string")),
               F.lit("key_not_plain")),
        F.when(F.col("_key_rows") > 1, F.lit("key_repeated")),
        F.when(_blank(F.col("Zone")), F.lit("zone_missing")),
        F.when(F.col("Zone").rlike(r"^\s|\s$"), F.lit("zone_untrimmed")),
        F.when(F.col("_name_keys") > own, F.lit("zone_shared")),
        F.when(_blank(F.col("Borough")), F.lit("borough_missing")),
        F.when(_blank(F.col("service_zone")), F.lit("service_zone_missing")),
    )
    return (rows.select("LocationID", "Zone", F.explode(F.filter(issues, lambda i: i.isNotNull()))
                        .alias("issue")))


# --- raw feed audits ---------------------------------------------------------

def late_arriving_trips(yellow_raw: DataFrame, green_raw: DataFrame) -> DataFrame:
    """Per fleet and delivering month: rows whose pickup lies outside that month, and how early."""

    def select(frame: DataFrame, tag: str) -> DataFrame:
        return frame.select(F.lit(tag).alias("taxi_type"), "file_month",
                            F.col(PICKUP_COLUMN[tag]).alias("pickup"))

    trips = _tagged(yellow_raw, green_raw, select)
    start = month_start(F.col("file_month"))
    following = F.timestamp_add("MONTH", F.lit(1), start)
    early = F.col("pickup") < start
    days_early = duration_micros(F.col("pickup"), start) / F.lit(float(MICROS_PER_DAY))
    return (trips.groupBy("taxi_type", "file_month")
            .agg(_count().alias("num_rows"),
                 F.count_if(early).alias("before_month"),
                 F.count_if(F.col("pickup") >= following).alias("after_month"),
                 F.count_if(F.col("pickup").isNull()).alias("null_pickup"),
                 F.max(F.when(early, days_early)).alias("max_days_early")))


def duplicate_trip_summary(yellow_raw: DataFrame, green_raw: DataFrame) -> DataFrame:
    """Per fleet and delivering month: all rows, distinct rows and the extra copies."""

    def per_fleet(frame: DataFrame, tag: str) -> DataFrame:
        copies = frame.groupBy(*frame.columns).agg(_count().alias("_copies"))
        return copies.select(F.lit(tag).alias("taxi_type"), "file_month", "_copies")

    distinct = _tagged(yellow_raw, green_raw, per_fleet)
    return (distinct.groupBy("taxi_type", "file_month")
            .agg(F.sum("_copies").alias("num_rows"), _count().alias("distinct_rows"))
            .withColumn("extra_copies", F.col("num_rows") - F.col("distinct_rows")))


def dedupe_trips(trips: DataFrame) -> DataFrame:
    """Trips with exact repeats collapsed to one row (NULL equals NULL)."""
    return trips.distinct()


def charge_sum_mismatches(yellow_raw: DataFrame, green_raw: DataFrame,
                          tolerance: float = CHARGE_SUM_TOLERANCE) -> DataFrame:
    """Per fleet and delivering month: rows whose billed total is NULL or differs from its charges."""

    def select(frame: DataFrame, tag: str) -> DataFrame:
        parts = [F.coalesce(F.col(c), F.lit(0.0)) for c in CHARGE_COMPONENTS[tag]]
        total = reduce(lambda a, b: a + b, parts)
        bad = F.col("total_amount").isNull() | (F.abs(F.col("total_amount") - total) > F.lit(tolerance))
        return frame.select(F.lit(tag).alias("taxi_type"), "file_month", bad.alias("bad"))

    return (_tagged(yellow_raw, green_raw, select)
            .groupBy("taxi_type", "file_month")
            .agg(_count().alias("num_rows"), F.count_if("bad").alias("num_mismatched")))


def refund_pairs(yellow_raw: DataFrame, green_raw: DataFrame) -> DataFrame:
    """Per fleet and delivering month of refunds: refunds, and how many reverse a recorded trip.

    A refund (negative total) is matched when the same fleet has a trip with
    the opposite total and the same vendor, times and zones, in any month.
    Trips are grouped by that identity with the absolute total, counting
    refunds and originals per delivering month; a window over each identity
    (a handful of rows after the partial aggregation) tells whether an
    original exists.  A NULL in the identity never matches.
    """
    identity = ["VendorID", "pickup", "dropoff", "PULocationID", "DOLocationID"]

    def select(frame: DataFrame, tag: str) -> DataFrame:
        return frame.select(F.lit(tag).alias("taxi_type"), "file_month", "VendorID",
                            F.col(PICKUP_COLUMN[tag]).alias("pickup"),
                            F.col(DROPOFF_COLUMN[tag]).alias("dropoff"),
                            "PULocationID", "DOLocationID", "total_amount")

    trips = _tagged(yellow_raw, green_raw, select).where(F.col("total_amount") != 0)
    grouped = (trips.groupBy("taxi_type", *identity, F.abs("total_amount").alias("amount"), "file_month")
               .agg(F.count_if(F.col("total_amount") < 0).alias("refunds"),
                    F.count_if(F.col("total_amount") > 0).alias("originals")))
    same_trip = Window.partitionBy("taxi_type", *identity, "amount")
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in identity])
    has_original = complete & (F.sum("originals").over(same_trip) > 0)
    # The window must see every month's originals before groups without
    # refunds are dropped, or an original delivered in another month is missed.
    return (grouped.withColumn("_has_original", has_original)
            .where(F.col("refunds") > 0)
            .withColumn("matched", F.when(F.col("_has_original"), F.col("refunds")).otherwise(F.lit(0)))
            .groupBy("taxi_type", "file_month")
            .agg(F.sum("refunds").alias("refunds"), F.sum("matched").cast("bigint").alias("matched"))
            .withColumn("unmatched", F.col("refunds") - F.col("matched")))


def payment_type_mix(yellow_raw: DataFrame, green_raw: DataFrame) -> DataFrame:
    """Per fleet, delivering month and payment type: rows, share of the month, mean billed total."""

    def select(frame: DataFrame, tag: str) -> DataFrame:
        return frame.select(F.lit(tag).alias("taxi_type"), "file_month", "payment_type", "total_amount")

    counts = (_tagged(yellow_raw, green_raw, select)
              .groupBy("taxi_type", "file_month", "payment_type")
              .agg(_count().alias("num_rows"), F.avg("total_amount").alias("avg_total")))
    month_rows = F.sum("num_rows").over(Window.partitionBy("taxi_type", "file_month"))
    return counts.select("taxi_type", "file_month", "payment_type", "num_rows",
                         (F.col("num_rows").cast("double") / month_rows).alias("share"), "avg_total")


def tipping_by_payment_type(yellow_raw: DataFrame, green_raw: DataFrame) -> DataFrame:
    """Tipping rate and mean tip per fleet and payment method, over raw records.

    The cleanup drops ``payment_type``, yet it is what decides tipping (cash
    tips are not recorded), so this reads the raw feeds.  Rows without a tip
    amount count as not tipped; ``avg_tip`` averages recorded tips.
    """

    def select(frame: DataFrame, tag: str) -> DataFrame:
        return frame.select(F.lit(tag).alias("taxi_type"), "payment_type", "tip_amount")

    return (_tagged(yellow_raw, green_raw, select)
            .groupBy("taxi_type", "payment_type")
            .agg(_count().alias("num_rows"),
                 F.count_if(F.coalesce(F.col("tip_amount") > 0, F.lit(False))).alias("_tipped"),
                 F.avg("tip_amount").alias("avg_tip"))
            .select("taxi_type", "payment_type", "num_rows",
                    (F.col("_tipped").cast("double") / F.col("num_rows")).alias("proportion_tipped"),
                    "avg_tip"))


# --- prepared table checks ---------------------------------------------------

INVARIANT_CHECKS = [
    "charge_negative_or_null", "time_outside_window", "taxi_type_invalid", "ehail_fee_null",
    "green_airport_fee_nonzero", "yellow_ehail_fee_nonzero", "pickup_unmatched", "dropoff_unmatched",
]


def prepared_trips_invariants(prepared: DataFrame, zones: DataFrame, window: DayWindow) -> DataFrame:
    """Violations of each rule the prepared table must satisfy, all eight checks always listed."""
    keys = known_zone_keys(zones)
    small = fits_broadcast(keys)
    flagged = flag_known(prepared, keys, "PULocationID", "_pu_known", small)
    flagged = flag_known(flagged, keys, "DOLocationID", "_do_known", small)
    taxi = F.col("taxi_type")
    rules = {
        "charge_negative_or_null": ~charges_valid(flagged, CHECKED_CHARGES),
        "time_outside_window": ~times_in_window(flagged, window),
        "taxi_type_invalid": ~F.coalesce(taxi.isin(list(FLEETS)), F.lit(False)),
        "ehail_fee_null": F.col("ehail_fee").isNull(),
        "green_airport_fee_nonzero": F.coalesce((taxi == "green") & (F.col("airport_fee") != 0), F.lit(False))
        | ((taxi == "green") & F.col("airport_fee").isNull()),
        "yellow_ehail_fee_nonzero": F.coalesce((taxi == "yellow") & (F.col("ehail_fee") != 0), F.lit(False))
        | ((taxi == "yellow") & F.col("ehail_fee").isNull()),
        "pickup_unmatched": ~F.col("_pu_known"),
        "dropoff_unmatched": ~F.col("_do_known"),
    }
    counts = flagged.agg(*[F.count_if(rules[name]).alias(name) for name in INVARIANT_CHECKS])
    pairs = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("violations"))
                      for name in INVARIANT_CHECKS])
    return counts.select(F.inline(pairs))


class InvariantViolation(AssertionError):
    """The prepared table breaks at least one of its rules."""


def assert_invariants(checks: DataFrame) -> DataFrame:
    """Fail when any check counts a violation; returns the eight rows, so that the checks run once."""
    rows = checks.collect()
    bad = {r["check_name"]: r["violations"] for r in rows if r["violations"]}
    if bad:
        raise InvariantViolation(f"prepared table violates its rules: {bad}")
    return checks.sparkSession.createDataFrame(rows, checks.schema)
