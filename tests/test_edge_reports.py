"""Hand-built prepared and raw rows for the rules of each report that sample data rarely exercises.

Every row here is made up for the tests.
"""

import datetime as dt

import pytest

from tripweave.functions.predicates import parse_day_window
from tripweave.operators import audit, demand, summaries
from tripweave.schemas import GREEN_SCHEMA, YELLOW_SCHEMA

WINDOW = parse_day_window("2022-01-01", "2022-12-31")
D = dt.datetime


def trips(spark, rows, **defaults):
    """Prepared-like trips: each row is a dict over a few columns, the rest default."""
    base = dict(taxi_type="yellow", VendorID=1, pickup_datetime=D(2022, 5, 1, 10), dropoff_datetime=D(2022, 5, 1, 10, 20),
                PULocationID=1, DOLocationID=2, trip_distance=2.0, fare_amount=10.0, tip_amount=0.0,
                total_amount=12.0, airport_fee=0.0, passenger_count=1.0,
                pickup_borough="A", pickup_zone="Alpha", pickup_service_zone="Core",
                dropoff_borough="B", dropoff_zone="Beta", dropoff_service_zone="Core")
    base.update(defaults)
    full = [{**base, **r} for r in rows]
    schema = ("taxi_type string, VendorID long, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
              "PULocationID long, DOLocationID long, trip_distance double, fare_amount double, tip_amount double, "
              "total_amount double, airport_fee double, passenger_count double, pickup_borough string, "
              "pickup_zone string, pickup_service_zone string, dropoff_borough string, dropoff_zone string, "
              "dropoff_service_zone string")
    names = [f.split(" ")[0] for f in schema.split(", ")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], schema)


def test_growth_compares_with_the_calendar_month_before(spark):
    df = trips(spark, [{"pickup_datetime": D(2022, 1, 5)}, {"pickup_datetime": D(2022, 1, 6)},
                       {"pickup_datetime": D(2022, 3, 1)}, {"pickup_datetime": D(2022, 4, 1)},
                       {"pickup_datetime": D(2022, 4, 2)}])
    out = {r["month"]: (r["num_trips"], r["prev_trips"], r["growth"])
           for r in demand.month_over_month_zone_growth(df, WINDOW).collect()}
    assert out == {"2022-01": (2, None, None), "2022-03": (1, 0, None), "2022-04": (2, 1, 1.0)}


def test_rolling_average_fills_missing_days_and_warms_up(spark):
    df = trips(spark, [{"pickup_datetime": D(2022, 1, 1, 8)}, {"pickup_datetime": D(2022, 1, 8, 8)},
                       {"pickup_datetime": D(2022, 1, 8, 9)}])
    out = {r["pickup_date"]: (r["num_trips"], r["avg_7d"])
           for r in demand.zone_daily_demand_rolling_avg(df, WINDOW).collect()}
    assert len(out) == 365
    assert out[dt.date(2022, 1, 1)] == (1, 1.0)
    assert out[dt.date(2022, 1, 2)] == (0, 0.5)
    assert out[dt.date(2022, 1, 7)][1] == pytest.approx(1 / 7)
    assert out[dt.date(2022, 1, 8)] == (2, pytest.approx(2 / 7))
    assert out[dt.date(2022, 12, 31)] == (0, 0.0)


def test_busiest_hour_takes_the_earliest_on_a_tie(spark):
    df = trips(spark, [{"pickup_datetime": D(2022, 5, 1, 17)}, {"pickup_datetime": D(2022, 5, 2, 9)},
                       {"pickup_datetime": D(2022, 5, 3, 17)}, {"pickup_datetime": D(2022, 5, 4, 9)},
                       {"pickup_datetime": D(2022, 5, 5, 23)}])
    row = demand.busiest_hour_per_zone(df).first()
    assert (row["busiest_hour"], row["hour_trips"], row["total_trips"]) == (9, 2, 5)


def test_top_dropoffs_keep_ties(spark):
    rows = [{"dropoff_zone": z} for z, n in (("a", 3), ("b", 2), ("c", 2), ("d", 2), ("e", 2), ("f", 2), ("g", 1))
            for _ in range(n)]
    out = demand.top_dropoffs_per_pickup_zone(trips(spark, rows)).collect()
    assert sorted((r["dropoff_zone"], r["dropoff_rank"]) for r in out) == [
        ("a", 1), ("b", 2), ("c", 2), ("d", 2), ("e", 2), ("f", 2)]


def test_trips_between_airports_count_both_ways(spark):
    df = trips(spark, [{"pickup_service_zone": "Airports", "dropoff_service_zone": "EWR", "airport_fee": 1.25},
                       {"pickup_service_zone": "airports"}, {"dropoff_service_zone": "EWR", "trip_distance": None}])
    out = {r["direction"]: (r["num_trips"], r["total_airport_fee"], r["avg_distance"])
           for r in summaries.airport_trip_summary(df).collect()}
    assert out == {"from_airport": (1, 1.25, 2.0), "to_airport": (2, 1.25, 2.0)}


def test_zone_served_by_one_fleet_has_zero_for_the_other(spark):
    df = trips(spark, [{"taxi_type": "green", "PULocationID": 7}, {"taxi_type": "green", "PULocationID": 7},
                       {"PULocationID": 8}])
    out = {r["PULocationID"]: (r["yellow_trips"], r["green_trips"], r["green_share"])
           for r in summaries.fleet_share_by_pickup_zone(df).collect()}
    assert out == {7: (0, 2, 1.0), 8: (1, 0, 0.0)}


def test_trip_inside_one_zone_is_a_departure_and_an_arrival(spark):
    df = trips(spark, [{"PULocationID": 5, "DOLocationID": 5, "pickup_datetime": D(2022, 5, 1, 7, 50),
                        "dropoff_datetime": D(2022, 5, 1, 8, 10)}])
    out = sorted(tuple(r) for r in demand.zone_net_flow_by_hour(df).collect())
    assert out == [(5, 7, 1, 0, -1), (5, 8, 0, 1, 1)]


def test_speed_needs_a_positive_duration_and_a_distance(spark):
    start = D(2022, 5, 1, 10)
    df = trips(spark, [{"dropoff_datetime": start, "pickup_datetime": start, "trip_distance": 50.0},
                       {"dropoff_datetime": start + dt.timedelta(minutes=30), "pickup_datetime": start,
                        "trip_distance": 50.0},
                       {"dropoff_datetime": start + dt.timedelta(minutes=30), "pickup_datetime": start,
                        "trip_distance": 40.0},
                       {"dropoff_datetime": start + dt.timedelta(minutes=1), "pickup_datetime": start,
                        "trip_distance": None}])
    out = [r["speed_mph"] for r in summaries.implausible_speed_trips(df).collect()]
    assert out == [100.0]


def test_duration_kinds(spark):
    start = D(2022, 5, 1, 10)
    df = trips(spark, [{"pickup_datetime": start, "dropoff_datetime": start - dt.timedelta(seconds=1)},
                       {"pickup_datetime": start, "dropoff_datetime": start},
                       {"pickup_datetime": start, "dropoff_datetime": start + dt.timedelta(hours=24)},
                       {"pickup_datetime": start, "dropoff_datetime": start + dt.timedelta(hours=24, seconds=1)}])
    out = {r["kind"]: r["num_trips"] for r in summaries.trip_duration_anomalies(df).collect()}
    assert out == {"negative": 1, "zero": 1, "over_24h": 1}


def _raw_yellow(spark, rows):
    base = dict(VendorID=1, tpep_pickup_datetime=D(2022, 3, 10), tpep_dropoff_datetime=D(2022, 3, 10, 0, 15),
                passenger_count=1.0, trip_distance=1.0, RatecodeID=1.0, store_and_fwd_flag="N", PULocationID=1,
                DOLocationID=2, payment_type=1, fare_amount=10.0, extra=0.5, mta_tax=0.5, tip_amount=1.0,
                tolls_amount=0.0, improvement_surcharge=0.3, total_amount=12.3, congestion_surcharge=0.0,
                airport_fee=0.0, file_month="2022-03")
    return spark.createDataFrame([tuple({**base, **r}[n] for n in YELLOW_SCHEMA.names) for r in rows],
                                 YELLOW_SCHEMA)


def test_late_rows_are_measured_against_exact_month_bounds(spark):
    y = _raw_yellow(spark, [{"tpep_pickup_datetime": D(2022, 3, 1)},
                            {"tpep_pickup_datetime": D(2022, 2, 28, 12)},
                            {"tpep_pickup_datetime": D(2022, 2, 26)},
                            {"tpep_pickup_datetime": D(2022, 4, 1)},
                            {"tpep_pickup_datetime": None}])
    row = audit.late_arriving_trips(y, spark.createDataFrame([], GREEN_SCHEMA)).first()
    assert (row["num_rows"], row["before_month"], row["after_month"], row["null_pickup"]) == (5, 2, 1, 1)
    assert row["max_days_early"] == pytest.approx(3.0)


def test_repeats_with_nulls_count_as_copies(spark):
    y = _raw_yellow(spark, [{"passenger_count": None}, {"passenger_count": None}, {"passenger_count": 2.0}])
    row = audit.duplicate_trip_summary(y, spark.createDataFrame([], GREEN_SCHEMA)).first()
    assert (row["num_rows"], row["distinct_rows"], row["extra_copies"]) == (3, 2, 1)


def test_charge_sum_treats_missing_parts_as_zero(spark):
    y = _raw_yellow(spark, [{}, {"extra": None, "total_amount": 11.8}, {"total_amount": None},
                            {"total_amount": 12.31}, {"total_amount": 12.304}])
    row = audit.charge_sum_mismatches(y, spark.createDataFrame([], GREEN_SCHEMA)).first()
    assert (row["num_rows"], row["num_mismatched"]) == (5, 2)


def test_unmatched_ids_count_per_role_with_null_as_its_own_row(spark):
    from tripweave.schemas import ZONE_SCHEMA

    zones = spark.createDataFrame([("1", "A", "Alpha", "Core")], ZONE_SCHEMA)
    df = trips(spark, [{"PULocationID": 999, "DOLocationID": 999}, {"PULocationID": None},
                       {"PULocationID": 1, "DOLocationID": 1}])
    out = {(r["role"], r["location_id"]): r["num_trips"]
           for r in audit.unmatched_location_ids(df, zones).collect()}
    assert out == {("pickup", 999): 1, ("dropoff", 999): 1, ("pickup", None): 1, ("dropoff", 2): 1}


def test_passenger_shares_sum_to_one_per_fleet(spark):
    df = trips(spark, [{"passenger_count": None}, {"passenger_count": 0.0}, {"passenger_count": 0.0},
                       {"taxi_type": "green", "passenger_count": 5.0}])
    out = {(r["taxi_type"], r["passenger_count"]): (r["num_trips"], r["share"])
           for r in summaries.passenger_count_distribution(df).collect()}
    assert out == {("yellow", None): (1, pytest.approx(1 / 3)), ("yellow", 0.0): (2, pytest.approx(2 / 3)),
                   ("green", 5.0): (1, 1.0)}


def test_speed_weighs_trips_by_length_and_skips_implausible_ones(spark):
    start = D(2022, 5, 1, 8)
    df = trips(spark, [
        {"pickup_datetime": start, "dropoff_datetime": start + dt.timedelta(hours=1), "trip_distance": 10.0},
        {"pickup_datetime": start, "dropoff_datetime": start + dt.timedelta(minutes=30), "trip_distance": 20.0},
        {"pickup_datetime": start, "dropoff_datetime": start, "trip_distance": 5.0},
        {"pickup_datetime": start, "dropoff_datetime": start + dt.timedelta(hours=1), "trip_distance": 0.0},
        {"pickup_datetime": start, "dropoff_datetime": start + dt.timedelta(hours=2), "trip_distance": 150.0},
        {"pickup_datetime": start, "dropoff_datetime": start + dt.timedelta(minutes=6), "trip_distance": 10.0},
    ])
    row = summaries.speed_by_borough_and_hour(df).first()
    assert (row["hour"], row["num_trips"]) == (8, 2)
    assert row["avg_mph"] == pytest.approx(30.0 / 1.5)


def test_revenue_concentration_orders_ties_by_route_and_reaches_one(spark):
    from tripweave.operators.routes import zone_pair_share_of_revenue

    df = trips(spark, [{"PULocationID": 3, "DOLocationID": 4, "total_amount": 50.0},
                       {"PULocationID": 1, "DOLocationID": 2, "total_amount": 25.0},
                       {"PULocationID": 1, "DOLocationID": 5, "total_amount": 25.0}])
    out = [(r["route_rank"], r["PULocationID"], r["DOLocationID"], r["revenue_share"], r["cumulative_share"])
           for r in zone_pair_share_of_revenue(df).orderBy("route_rank").collect()]
    assert out == [(1, 3, 4, 0.5, 0.5), (2, 1, 2, 0.25, 0.75), (3, 1, 5, 0.25, 1.0)]


def test_tipping_by_payment_counts_missing_tips_as_untipped(spark):
    y = _raw_yellow(spark, [{"payment_type": 1, "tip_amount": 2.0}, {"payment_type": 1, "tip_amount": None},
                            {"payment_type": 1, "tip_amount": 0.0}, {"payment_type": 2, "tip_amount": 0.0},
                            {"payment_type": None, "tip_amount": 1.0}])
    out = {r["payment_type"]: (r["num_rows"], r["proportion_tipped"], r["avg_tip"])
           for r in audit.tipping_by_payment_type(y, spark.createDataFrame([], GREEN_SCHEMA)).collect()}
    assert out == {1: (3, pytest.approx(1 / 3), 1.0), 2: (1, 0.0, 0.0), None: (1, 1.0, 1.0)}


def test_a_malformed_delivery_month_counts_rows_but_measures_nothing(spark):
    # A made-up delivery label that is not a YYYY-MM month.
    y = _raw_yellow(spark, [{"file_month": "2022-13"}, {"file_month": "2022-13", "tpep_pickup_datetime": None}])
    row = audit.late_arriving_trips(y, spark.createDataFrame([], GREEN_SCHEMA)).first()
    assert (row["num_rows"], row["before_month"], row["after_month"], row["null_pickup"]) == (2, 0, 0, 1)
    assert row["max_days_early"] is None


def test_green_charge_sum_includes_the_booking_fee(spark):
    # Made-up outer-area trips: charges add up to 12.3 plus the booking fee.
    base = dict(VendorID=2, lpep_pickup_datetime=D(2022, 3, 10), lpep_dropoff_datetime=D(2022, 3, 10, 0, 15),
                store_and_fwd_flag="N", RatecodeID=1.0, PULocationID=1, DOLocationID=2, passenger_count=1.0,
                trip_distance=1.0, fare_amount=10.0, extra=0.5, mta_tax=0.5, tip_amount=1.0, tolls_amount=0.0,
                ehail_fee=1.0, improvement_surcharge=0.3, total_amount=13.3, payment_type=1, trip_type=1.0,
                congestion_surcharge=0.0, file_month="2022-03")
    rows = [base, {**base, "total_amount": 12.3}, {**base, "ehail_fee": None, "total_amount": 12.3}]
    g = spark.createDataFrame([tuple(r[n] for n in GREEN_SCHEMA.names) for r in rows], GREEN_SCHEMA)
    row = audit.charge_sum_mismatches(spark.createDataFrame([], YELLOW_SCHEMA), g).first()
    assert (row["taxi_type"], row["num_rows"], row["num_mismatched"]) == ("green", 3, 1)


def test_borough_flows_keep_null_boroughs_as_their_own_group(spark):
    df = trips(spark, [{"pickup_borough": None, "total_amount": 5.0}, {"pickup_borough": None, "total_amount": 7.0,
                                                                      "trip_distance": None},
                       {"pickup_borough": "A", "dropoff_borough": None, "trip_distance": None}])
    out = {(r["pickup_borough"], r["dropoff_borough"]): (r["num_trips"], r["total_revenue"], r["avg_distance"])
           for r in summaries.borough_flow_matrix(df).collect()}
    assert out == {(None, "B"): (2, 12.0, 2.0), ("A", None): (1, 12.0, None)}


def test_fare_per_mile_keeps_distances_above_zero_up_to_the_limit(spark):
    df = trips(spark, [{"trip_distance": 0.0, "fare_amount": 9.0}, {"trip_distance": 50.0, "fare_amount": 100.0},
                       {"trip_distance": 100.0, "fare_amount": 200.0}, {"trip_distance": 101.0, "fare_amount": 9.0},
                       {"trip_distance": None, "fare_amount": 9.0}])
    row = summaries.fare_per_mile_by_borough(df).first()
    assert (row["num_trips"], row["total_miles"], row["fare_per_mile"]) == (2, 150.0, 2.0)


def test_weekdays_run_from_monday_one_to_sunday_seven(spark):
    # 2022-05-01 was a Sunday and 2022-05-02 a Monday.
    df = trips(spark, [{"pickup_datetime": D(2022, 5, 1, 9), "tip_amount": 2.0, "fare_amount": 10.0},
                       {"pickup_datetime": D(2022, 5, 2, 9), "tip_amount": 0.0, "fare_amount": 0.0}])
    out = {r["weekday"]: (r["hour"], r["proportion_tipped"], r["avg_tip_pct"])
           for r in summaries.tip_rate_by_hour_and_weekday(df).collect()}
    assert out == {7: (9, 1.0, 0.2), 1: (9, 0.0, None)}


def test_monthly_summary_uses_the_pickup_month(spark):
    df = trips(spark, [{"pickup_datetime": D(2022, 1, 31, 23, 50), "dropoff_datetime": D(2022, 2, 1, 0, 10),
                        "tip_amount": 1.0},
                       {"pickup_datetime": D(2022, 2, 1, 0, 5), "trip_distance": None}])
    out = {r["month"]: (r["num_trips"], r["avg_distance"], r["proportion_tipped"])
           for r in summaries.monthly_fleet_summary(df).collect()}
    assert out == {"2022-01": (1, 2.0, 1.0), "2022-02": (1, None, 0.0)}


def test_top_routes_break_ties_by_route_ids(spark):
    from tripweave.operators.approx import approx_top_routes

    rows = [{"PULocationID": 1, "DOLocationID": 1}] * 2 + [
        {"PULocationID": p, "DOLocationID": d} for p in (5, 3, 4) for d in (9, 8, 7, 6, 2, 1, 3)]
    out = [(r["PULocationID"], r["DOLocationID"], r["est_trips"]) for r in approx_top_routes(trips(spark, rows)).collect()]
    assert len(out) == 20
    assert out[0] == (1, 1, 2)
    assert out[1:] == [(p, d, 1) for p in (3, 4, 5) for d in (1, 2, 3, 6, 7, 8, 9)][:19]
