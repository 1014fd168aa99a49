"""The physical plans keep work in the JVM, push filters into the scans and broadcast only the lookup."""

import contextlib
import io
import re

import pytest

from tripweave.plans import runs


def _plan(df) -> str:
    # Plans are checked as written, not as rewritten to read frames other tests cached.
    df.sparkSession.catalog.clearCache()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["zone_tipping", "route_popularity", "hourly_pickup_demand",
                                  "route_duration_stats", "refund_pairs", "zone_net_flow_by_hour"])
def test_no_python_in_the_plan(spark, data_root, name):
    plan = _plan(getattr(runs, name)(spark, f"{data_root}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_rules_reach_the_scans_and_lookups_are_broadcast(spark, data_root):
    plan = _plan(runs.zone_tipping(spark, f"{data_root}/sf0.001"))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert len([p for p in pushed if "GreaterThanOrEqual(fare_amount,0.0)" in p]) == 2
    assert all("LessThanOrEqual" in p for p in pushed if "fare_amount" in p)
    joins = [line for line in plan.splitlines() if re.match(r"^\(\d+\) \w*Join", line)]
    # Adaptive execution may print an initial and a final plan; every join in either is broadcast.
    assert len(joins) in (2, 4) and all("BroadcastHashJoin" in line for line in joins)
    assert "SortMergeJoin" not in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "tpep" in line][0]
    assert "store_and_fwd_flag" not in read and "passenger_count" not in read


def test_reports_aggregate_partially_before_the_shuffle(spark, data_root):
    plan = _plan(runs.route_popularity(spark, f"{data_root}/sf0.001"))
    assert plan.count("HashAggregate") >= 2


LAZY_QUERIES = [
    "scan_yellow_trips", "scan_green_trips", "scan_zone_lookup", "conform_yellow", "conform_green",
    "filter_non_negative", "filter_time_window", "clean_yellow", "clean_green", "union_fleets",
    "attach_pickup_zone", "stage_row_counts", "zone_tipping", "destination_fares", "route_popularity",
    "top_routes", "borough_flow_matrix", "monthly_fleet_summary", "fare_per_mile_by_borough",
    "airport_trip_summary", "fleet_share_by_pickup_zone", "passenger_count_distribution",
    "tip_rate_by_hour_and_weekday", "trip_duration_anomalies", "speed_by_borough_and_hour", "implausible_speed_trips",
    "hourly_pickup_demand", "busiest_hour_per_zone", "zone_daily_demand_rolling_avg",
    "month_over_month_zone_growth", "daily_revenue_running_total", "zone_net_flow_by_hour",
    "top_dropoffs_per_pickup_zone", "route_fare_spread", "zone_pair_share_of_revenue", "route_fare_outliers", "route_duration_stats",
    "approx_fare_quantiles_by_zone", "approx_distinct_routes_per_day", "approx_trip_duration_quantiles",
    "approx_top_routes", "stratified_trip_sample", "rejection_summary", "vendor_quality_by_month",
    "unmatched_location_ids", "zone_lookup_audit", "late_arriving_trips", "duplicate_trip_summary",
    "dedupe_prepared_trips", "charge_sum_mismatches", "refund_pairs", "payment_type_mix", "tipping_by_payment_type",
    "fare_distance_regression", "zone_demand_forecast", "demand_forecast_backtest",
]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_pairwise_joins_and_no_python(spark, data_root, name):
    plan = _plan(getattr(runs, name)(spark, f"{data_root}/sf0.001"))
    for marker in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert marker not in plan, marker


def test_the_cleanup_is_a_map_only_job(spark, data_root):
    from tripweave.plans import cleanup
    from tripweave.sources.layout import TripTables

    plan = _plan(cleanup.prepared_trips(spark, TripTables.in_folder(f"{data_root}/sf0.001")))
    exchanges = [line for line in plan.splitlines() if re.match(r"^\(\d+\) \w*Exchange", line)]
    assert exchanges and all("BroadcastExchange" in line for line in exchanges)
