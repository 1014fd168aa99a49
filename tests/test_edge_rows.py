"""Hand-built rows that each change one thing in an otherwise valid trip.

Every trip and lookup row here is made up for the tests.
"""

import contextlib
import datetime as dt
import io
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tripweave.functions.predicates import parse_day_window
from tripweave.operators import reports
from tripweave.operators.audit import zone_lookup_audit
from tripweave.operators.conform import GREEN, YELLOW, conform, union_fleets
from tripweave.operators.enrich import attach_zones
from tripweave.operators.quality import clean
from tripweave.plans.cleanup import prepare_trips, trip_cleanup_job
from tripweave.schemas import GREEN_SCHEMA, YELLOW_SCHEMA, ZONE_SCHEMA
from tripweave.sources.layout import TripTables

WINDOW = parse_day_window("2022-01-01", "2022-12-31")
T0 = dt.datetime(2022, 5, 1, 10, 0, 0)
T1 = dt.datetime(2022, 5, 1, 10, 20, 0)


def yellow(**changes):
    base = dict(VendorID=1, tpep_pickup_datetime=T0, tpep_dropoff_datetime=T1, passenger_count=1.0,
                trip_distance=2.0, RatecodeID=1.0, store_and_fwd_flag="N", PULocationID=1, DOLocationID=2,
                payment_type=1, fare_amount=10.0, extra=0.5, mta_tax=0.5, tip_amount=2.0, tolls_amount=0.0,
                improvement_surcharge=0.3, total_amount=15.8, congestion_surcharge=2.5, airport_fee=0.0,
                file_month="2022-05")
    base.update(changes)
    return tuple(base[name] for name in YELLOW_SCHEMA.names)


def green(**changes):
    base = dict(VendorID=2, lpep_pickup_datetime=T0, lpep_dropoff_datetime=T1, store_and_fwd_flag="N",
                RatecodeID=1.0, PULocationID=1, DOLocationID=2, passenger_count=1.0, trip_distance=2.0,
                fare_amount=10.0, extra=0.5, mta_tax=0.5, tip_amount=2.0, tolls_amount=0.0, ehail_fee=None,
                improvement_surcharge=0.3, total_amount=15.8, payment_type=1, trip_type=1.0,
                congestion_surcharge=2.5, file_month="2022-05")
    base.update(changes)
    return tuple(base[name] for name in GREEN_SCHEMA.names)


def zones_df(spark, rows=None):
    rows = rows or [("1", "Northgate", "Alpha", "Core Zone"), ("2", "Riverside", "Beta", "Outer Zone")]
    return spark.createDataFrame(rows, ZONE_SCHEMA)


def kept_yellow(spark, *rows):
    df = spark.createDataFrame(list(rows), YELLOW_SCHEMA)
    return clean(conform(df, YELLOW), WINDOW).count()


@pytest.mark.parametrize("charge", ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                                    "improvement_surcharge", "total_amount", "congestion_surcharge",
                                    "airport_fee"])
def test_negative_or_missing_charge_drops_the_trip(spark, charge):
    assert kept_yellow(spark, yellow(**{charge: -0.01})) == 0
    assert kept_yellow(spark, yellow(**{charge: None})) == 0


@pytest.mark.parametrize("value", [0.0, -0.0, math.nan, math.inf])
def test_zero_negative_zero_nan_and_infinity_pass(spark, value):
    assert kept_yellow(spark, yellow(fare_amount=value)) == 1


def test_absent_charge_is_not_checked(spark):
    schema = YELLOW_SCHEMA
    df = spark.createDataFrame([yellow(congestion_surcharge=-5.0)], schema).drop("congestion_surcharge")
    assert clean(conform(df, YELLOW), WINDOW).count() == 1


def test_charge_names_match_case_insensitively(spark):
    df = spark.createDataFrame([yellow(airport_fee=-1.0)], YELLOW_SCHEMA).withColumnRenamed(
        "airport_fee", "Airport_fee")
    assert clean(conform(df, YELLOW), WINDOW).count() == 0


def test_green_fees_are_conformed_before_the_checks(spark):
    rows = [green(ehail_fee=None), green(ehail_fee=-1.0), green(trip_distance=-3.0)]
    df = spark.createDataFrame(rows, GREEN_SCHEMA).withColumn("airport_fee", F.lit(-1.0))
    out = clean(conform(df, GREEN), WINDOW).orderBy("ehail_fee").collect()
    assert [r["ehail_fee"] for r in out] == [-1.0, 0.0, 0.0]
    assert all(r["airport_fee"] == 0.0 for r in out)
    assert out[0]["taxi_type"] == "green"


def test_all_null_ehail_column_becomes_zero(spark):
    df = spark.createDataFrame([green()], GREEN_SCHEMA).withColumn("ehail_fee", F.lit(None))
    assert conform(df, GREEN).select("ehail_fee").first()[0] == 0.0


def test_window_bounds_are_inclusive_to_the_second(spark):
    first = dt.datetime(2022, 1, 1, 0, 0, 0)
    last = dt.datetime(2022, 12, 31, 23, 59, 59)
    assert kept_yellow(spark, yellow(tpep_pickup_datetime=first, tpep_dropoff_datetime=last)) == 1
    assert kept_yellow(spark, yellow(tpep_dropoff_datetime=last + dt.timedelta(milliseconds=500))) == 0
    assert kept_yellow(spark, yellow(tpep_pickup_datetime=first - dt.timedelta(seconds=1))) == 0
    assert kept_yellow(spark, yellow(tpep_dropoff_datetime=last + dt.timedelta(seconds=1))) == 0
    assert kept_yellow(spark, yellow(tpep_pickup_datetime=None)) == 0
    assert kept_yellow(spark, yellow(tpep_dropoff_datetime=None)) == 0
    assert kept_yellow(spark, yellow(tpep_pickup_datetime=T1, tpep_dropoff_datetime=T0)) == 1


@pytest.mark.parametrize("start,end", [("2022-13-45", "2022-12-31"), ("2022-01-01", "2021-12-31"),
                                       ("2022-1-1", "2022-12-31"), ("tomorrow", "2022-12-31")])
def test_bad_windows_fail_before_anything_is_written(spark, data_root, scratch, start, end):
    out = f"{scratch}/never"
    with pytest.raises(ValueError):
        trip_cleanup_job(spark, TripTables.in_folder(f"{data_root}/sf0.001"), out, start, end)
    import os
    assert not os.path.exists(out)


def test_lookup_keys_are_trimmed_integers(spark):
    zones = zones_df(spark, [("01", "A", "One", "Core"), (" 2 ", "B", "Two", "Core"),
                             ("x", "C", "Ex", "Core"), ("1.0", "D", "Dec", "Core")])
    trips = conform(spark.createDataFrame([yellow(PULocationID=1, DOLocationID=2)], YELLOW_SCHEMA), YELLOW)
    out = attach_zones(trips, zones).collect()
    assert [(r["pickup_zone"], r["dropoff_zone"]) for r in out] == [("One", "Two")]


def test_unknown_or_missing_zone_drops_and_repeated_key_multiplies(spark):
    zones = zones_df(spark, [("1", "A", "One", "Core"), ("1", "A", "One bis", "Core"), ("2", "B", "Two", "Core")])
    rows = [yellow(PULocationID=1, DOLocationID=1), yellow(PULocationID=999), yellow(DOLocationID=None)]
    trips = conform(spark.createDataFrame(rows, YELLOW_SCHEMA), YELLOW)
    assert attach_zones(trips, zones).count() == 4


def test_union_keeps_repeats_and_rejects_one_sided_columns(spark):
    y = conform(spark.createDataFrame([yellow(), yellow()], YELLOW_SCHEMA), YELLOW)
    g = conform(spark.createDataFrame([green()], GREEN_SCHEMA), GREEN)
    assert union_fleets(y, g).count() == 3
    with pytest.raises(ValueError, match="different columns"):
        union_fleets(y.withColumn("surprise", F.lit(1)), g)


def _prepared(spark, trips_per_zone):
    rows = []
    for zone, n in trips_per_zone.items():
        rows += [yellow(DOLocationID=zone, tip_amount=float(i % 2)) for i in range(n)]
    zones = zones_df(spark, [("1", "N", "Home", "Core")] + [(str(z), "B", f"Z{z}", "Outer") for z in trips_per_zone])
    return prepare_trips(spark.createDataFrame(rows, YELLOW_SCHEMA),
                         spark.createDataFrame([], GREEN_SCHEMA), zones, WINDOW)


def test_tipping_report_needs_more_than_ten_trips(spark):
    out = reports.zone_tipping(_prepared(spark, {20: 10, 21: 11})).collect()
    assert [r["dropoff_zone"] for r in out] == ["Z21"]


def test_tipping_statistics_skip_null_tips_but_count_the_rows(spark):
    rows = [Row(dropoff_service_zone="S", dropoff_borough="B", dropoff_zone="Z", tip_amount=t, total_amount=1.0)
            for t in (0.0, 2.0, None)]
    out = reports.zone_tipping(spark.createDataFrame(rows), more_than=0).first()
    assert (out["avg_tip"], out["total_tippers"], out["num_rows"]) == (1.0, 1, 3)


def test_routes_merge_shared_names_and_keep_direction(spark):
    zones = zones_df(spark, [("1", "A", "Same", "Core"), ("2", "A", "Same", "Core"), ("3", "B", "Other", "Core")])
    rows = [yellow(PULocationID=1, DOLocationID=3), yellow(PULocationID=2, DOLocationID=3),
            yellow(PULocationID=3, DOLocationID=1)]
    prepared = prepare_trips(spark.createDataFrame(rows, YELLOW_SCHEMA), spark.createDataFrame([], GREEN_SCHEMA),
                             zones, WINDOW)
    out = {(r["pickup_zone"], r["dropoff_zone"]): r["num_trips"] for r in reports.route_popularity(prepared).collect()}
    assert out == {("Same", "Other"): 2, ("Other", "Same"): 1}


def test_ties_are_ordered_by_group_keys(spark):
    rows = [Row(dropoff_service_zone="S", dropoff_borough="B", dropoff_zone=z, tip_amount=1.0, total_amount=5.0)
            for z in ("c", "a", "b") for _ in range(11)]
    out = reports.destination_fares(spark.createDataFrame(rows)).collect()
    assert [r["dropoff_zone"] for r in out] == ["a", "b", "c"]


def test_lookup_audit_reports_each_problem(spark):
    zones = zones_df(spark, [("045", "A", "Alpha", "Core"), ("45", "A", "Alpha", "Core"),
                             ("x", "A", "Gamma ", ""), ("7", None, None, None), ("8", "B", "Beta", "Core"),
                             ("9", "B", "Beta", "Core")])
    got = {(r["LocationID"], r["issue"]) for r in zone_lookup_audit(zones).collect()}
    assert got == {
        ("045", "key_not_plain"), ("045", "key_repeated"), ("45", "key_repeated"),
        ("x", "key_not_integer"), ("x", "zone_untrimmed"), ("x", "service_zone_missing"),
        ("7", "zone_missing"), ("7", "borough_missing"), ("7", "service_zone_missing"),
        ("8", "zone_shared"), ("9", "zone_shared"),
    }


def test_salted_join_gives_the_same_rows_as_the_broadcast_join(spark, data_root):
    from collections import Counter

    from tripweave.plans.cleanup import clean_fleet
    from tripweave.sources.trips import read_yellow_trips
    from tripweave.sources.zones import read_zone_lookup

    base = f"{data_root}/odd"
    trips = clean_fleet(read_yellow_trips(spark, f"{base}/yellow_trips.parquet"), YELLOW, WINDOW)
    zones = read_zone_lookup(spark, f"{base}/taxi_zones.parquet")
    broadcast = attach_zones(trips, zones)
    salted = attach_zones(trips, zones, max_broadcast_rows=1, salts=4)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        salted.explain()
    # The join keys carry the salt; Spark may still choose its own strategy for a tiny side.
    assert "_pickup_salt" in plan.getvalue() and "_dropoff_salt" in plan.getvalue()
    assert Counter(tuple(r) for r in salted.collect()) == Counter(tuple(r) for r in broadcast.collect())


def test_refunds_match_originals_in_any_month(spark):
    from tripweave.operators.audit import refund_pairs

    later = dt.datetime(2022, 5, 2, 9, 0, 0)
    rows = [
        yellow(file_month="2022-01", total_amount=15.8),                      # original
        yellow(file_month="2022-02", total_amount=-15.8),                     # its refund, a month later
        yellow(file_month="2022-02", total_amount=-15.8),                     # a second refund of it
        yellow(file_month="2022-02", total_amount=-9.0),                      # no trip billed 9.0
        yellow(file_month="2022-02", VendorID=None, total_amount=-15.8),      # NULL identity never matches
        yellow(file_month="2022-03", tpep_pickup_datetime=later, total_amount=-15.8),  # other times
    ]
    df = spark.createDataFrame(rows, YELLOW_SCHEMA)
    out = {(r["taxi_type"], r["file_month"]): (r["refunds"], r["matched"], r["unmatched"])
           for r in refund_pairs(df, spark.createDataFrame([], GREEN_SCHEMA)).collect()}
    assert out == {("yellow", "2022-02"): (4, 2, 2), ("yellow", "2022-03"): (1, 0, 1)}


def test_salting_spreads_a_hot_zone_over_several_tasks(spark):
    # Made-up trips that all start and end in one zone, the worst case for a shuffle join.
    rows = [yellow(PULocationID=1, DOLocationID=1, VendorID=i % 7, trip_distance=float(i)) for i in range(4000)]
    trips = conform(spark.createDataFrame(rows, YELLOW_SCHEMA), YELLOW)
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        salted = attach_zones(trips, zones_df(spark), roles=(("PULocationID", "pickup"),),
                              max_broadcast_rows=1, salts=8)
        per_task = [r["n"] for r in salted.groupBy(F.spark_partition_id().alias("p"))
                    .agg(F.count(F.lit(1)).alias("n")).collect()]
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    assert sum(per_task) == 4000
    assert len(per_task) >= 4 and max(per_task) < 4000 / 2


def test_zone_aware_times_use_utc_bounds_whatever_the_session_zone(spark):
    from tripweave.functions.predicates import times_in_window

    saved = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Made-up instants around the start of the window, written in UTC.
        df = spark.createDataFrame([("2022-01-01T00:00:00Z",), ("2021-12-31T23:59:59Z",),
                                    ("2022-12-31T23:59:59Z",), ("2023-01-01T00:00:00Z",)], "t string")
        df = df.select(F.col("t"), F.to_timestamp("t").alias("pickup_datetime"),
                       F.to_timestamp("t").alias("dropoff_datetime"))
        kept = [r["t"] for r in df.where(times_in_window(df, WINDOW)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)
    assert sorted(kept) == ["2022-01-01T00:00:00Z", "2022-12-31T23:59:59Z"]


def test_broadcast_check_bounds_rows_and_bytes(spark):
    from tripweave.operators.enrich import fits_broadcast

    # Made-up lookup rows: three short ones and one with a very long name.
    small = zones_df(spark)
    assert fits_broadcast(small)
    assert not fits_broadcast(small, max_rows=1)
    long_name = zones_df(spark, [("1", "A", "x" * 5000, "Core")])
    assert fits_broadcast(long_name)
    assert not fits_broadcast(long_name, max_bytes=1000)


def test_a_lookup_too_large_to_broadcast_flags_the_same_rows(spark):
    from tripweave.operators.enrich import flag_known

    trips = spark.createDataFrame([(1, n) for n in range(20)] + [(None, 1), (2, 1), (2, 1)], "place int, n int")
    keys = spark.createDataFrame([(1,), (3,)], "zone_key int")
    small, large = (sorted(flag_known(trips, keys, "place", "known", b).collect(), key=str) for b in (True, False))
    assert small == large and len(large) == 23 and sum(r["known"] for r in large) == 20
