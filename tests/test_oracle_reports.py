"""Reports, summaries, demand, route statistics and audits against DuckDB statements."""

import pytest

from tests.compare import assert_same_rows, duck_columns, duck_rows, spark_rows
from tripweave.operators import approx, audit_sql, demand, fleet_use, models, monitoring, routes, summaries
from tripweave.plans import cleanup, runs

P = cleanup.over_prepared

CASES = {
    "borough_flow_matrix": (runs.borough_flow_matrix, P(summaries.BOROUGH_FLOW_MATRIX_SQL)),
    "monthly_fleet_summary": (runs.monthly_fleet_summary, P(summaries.MONTHLY_FLEET_SUMMARY_SQL)),
    "fare_per_mile_by_borough": (runs.fare_per_mile_by_borough,
                                 P(summaries.FARE_PER_MILE_BY_BOROUGH_SQL)),
    "airport_trip_summary": (runs.airport_trip_summary, P(summaries.AIRPORT_TRIP_SUMMARY_SQL)),
    "fleet_share_by_pickup_zone": (runs.fleet_share_by_pickup_zone,
                                   P(summaries.FLEET_SHARE_BY_PICKUP_ZONE_SQL)),
    "passenger_count_distribution": (runs.passenger_count_distribution,
                                     P(summaries.PASSENGER_COUNT_DISTRIBUTION_SQL)),
    "tip_rate_by_hour_and_weekday": (runs.tip_rate_by_hour_and_weekday,
                                     P(summaries.TIP_RATE_BY_HOUR_AND_WEEKDAY_SQL)),
    "trip_duration_anomalies": (runs.trip_duration_anomalies, P(summaries.TRIP_DURATION_ANOMALIES_SQL)),
    "speed_by_borough_and_hour": (runs.speed_by_borough_and_hour,
                                  P(summaries.SPEED_BY_BOROUGH_AND_HOUR_SQL)),
    "implausible_speed_trips": (runs.implausible_speed_trips, P(summaries.IMPLAUSIBLE_SPEED_TRIPS_SQL)),
    "hourly_pickup_demand": (runs.hourly_pickup_demand, P(demand.HOURLY_PICKUP_DEMAND_SQL)),
    "busiest_hour_per_zone": (runs.busiest_hour_per_zone, P(demand.BUSIEST_HOUR_PER_ZONE_SQL)),
    "zone_daily_demand_rolling_avg": (runs.zone_daily_demand_rolling_avg,
                                      P(demand.ZONE_DAILY_DEMAND_ROLLING_AVG_SQL)),
    "month_over_month_zone_growth": (runs.month_over_month_zone_growth,
                                     P(demand.MONTH_OVER_MONTH_ZONE_GROWTH_SQL)),
    "daily_revenue_running_total": (runs.daily_revenue_running_total,
                                    P(demand.DAILY_REVENUE_RUNNING_TOTAL_SQL)),
    "zone_net_flow_by_hour": (runs.zone_net_flow_by_hour, P(demand.ZONE_NET_FLOW_BY_HOUR_SQL)),
    "top_dropoffs_per_pickup_zone": (runs.top_dropoffs_per_pickup_zone,
                                     P(demand.TOP_DROPOFFS_PER_PICKUP_ZONE_SQL)),
    "route_fare_spread": (runs.route_fare_spread, P(routes.ROUTE_FARE_SPREAD_SQL)),
    "route_fare_outliers": (runs.route_fare_outliers, P(routes.ROUTE_FARE_OUTLIERS_SQL)),
    "route_duration_stats": (runs.route_duration_stats, P(routes.ROUTE_DURATION_STATS_SQL)),
    "zone_pair_share_of_revenue": (runs.zone_pair_share_of_revenue,
                                   P(routes.ZONE_PAIR_SHARE_OF_REVENUE_SQL)),
    "approx_distinct_routes_per_day": (runs.approx_distinct_routes_per_day,
                                       P(approx.DISTINCT_ROUTES_PER_DAY_SQL)),
    "approx_top_routes": (runs.approx_top_routes, P(approx.TOP_ROUTE_COUNTS_SQL)),
    "zone_demand_forecast": (runs.zone_demand_forecast, P(models.ZONE_DEMAND_FORECAST_SQL)),
    "demand_forecast_backtest": (runs.demand_forecast_backtest, P(models.DEMAND_FORECAST_BACKTEST_SQL)),
    "raw_feed_profile": (runs.raw_feed_profile, monitoring.RAW_FEED_PROFILE_SQL),
    "congestion_surcharge_coverage": (runs.congestion_surcharge_coverage,
                                      P(monitoring.CONGESTION_SURCHARGE_COVERAGE_SQL,
                                        cleanup.TRIPS_WITH_MISSING_CHARGES_SQL)),
    "trip_time_by_weekday_and_hour": (runs.trip_time_by_weekday_and_hour,
                                      P(monitoring.TRIP_TIME_BY_WEEKDAY_AND_HOUR_SQL)),
    "shared_ride_potential": (runs.shared_ride_potential,
                              P(monitoring.SHARED_RIDE_POTENTIAL_SQL, cleanup.CLEAN_TRIPS_SQL)),
    "trips_in_progress": (runs.trips_in_progress, P(fleet_use.TRIPS_IN_PROGRESS_SQL, cleanup.CLEAN_TRIPS_SQL)),
    "rejected_trips_quarantine": (runs.rejected_trips_quarantine, audit_sql.REJECTED_TRIPS_SQL),
    "rejection_summary": (runs.rejection_summary, audit_sql.REJECTION_SUMMARY_SQL),
    "vendor_quality_by_month": (runs.vendor_quality_by_month, audit_sql.VENDOR_QUALITY_BY_MONTH_SQL),
    "unmatched_location_ids": (runs.unmatched_location_ids, audit_sql.UNMATCHED_LOCATION_IDS_SQL),
    "zone_lookup_audit": (runs.zone_lookup_audit, audit_sql.ZONE_LOOKUP_AUDIT_SQL),
    "late_arriving_trips": (runs.late_arriving_trips, audit_sql.LATE_ARRIVING_TRIPS_SQL),
    "duplicate_trip_summary": (runs.duplicate_trip_summary, audit_sql.DUPLICATE_TRIP_SUMMARY_SQL),
    "dedupe_prepared_trips": (runs.dedupe_prepared_trips, P(audit_sql.DEDUPE_PREPARED_TRIPS_SQL)),
    "charge_sum_mismatches": (runs.charge_sum_mismatches, audit_sql.CHARGE_SUM_MISMATCHES_SQL),
    "refund_pairs": (runs.refund_pairs, audit_sql.REFUND_PAIRS_SQL),
    "payment_type_mix": (runs.payment_type_mix, audit_sql.PAYMENT_TYPE_MIX_SQL),
    "tipping_by_payment_type": (runs.tipping_by_payment_type, audit_sql.TIPPING_BY_PAYMENT_TYPE_SQL),
    "prepared_trips_invariants": (runs.prepared_trips_invariants,
                                  audit_sql.PREPARED_TRIPS_INVARIANTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, folder, name):
    run, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    df = run(spark, data_dir)
    assert df.columns == duck_columns(data_dir, sql)
    assert_same_rows(spark_rows(df), duck_rows(data_dir, sql))
