"""Runnable queries: each takes a session and a folder holding the three input tables.

These are the entry points a scheduler or notebook calls.  Each reads
``yellow_trips.parquet``, ``green_trips.parquet`` and ``taxi_zones.parquet``
from the folder, builds its plan from the library's operators and returns
the result as a lazy DataFrame.  Jobs that write tables put them under the
session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.operators import (
    approx, audit, daily_sketches, demand, fleet_use, graph, models, monitoring, reports, routes, summaries, transfers)
from tripweave.operators.conform import GREEN, YELLOW, conform, union_fleets as _union
from tripweave.operators.enrich import attach_zones
from tripweave.operators.quality import filter_non_negative as _non_negative
from tripweave.operators.quality import filter_time_window as _time_window
from tripweave.plans import analysis, cleanup, editions, incremental
from tripweave.schemas import TRIP_COLUMNS
from tripweave.sources import landing
from tripweave.sources.layout import TripTables
from tripweave.sources.trips import read_green_trips, read_yellow_trips
from tripweave.sources.zones import read_zone_lookup
from tripweave.streaming import jobs as streams
from tripweave.streaming import sources as stream_sources
from tripweave.workspace import new_run_dir


def _tables(data_dir: str) -> TripTables:
    return TripTables.in_folder(data_dir)


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanup.prepared_trips(spark, _tables(data_dir))


def _prepared_with_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleanup.prepared_trips(spark, _tables(data_dir), keep=("payment_type",))


def _conformed_both(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(data_dir)
    return _union(conform(read_yellow_trips(spark, t.yellow), YELLOW),
                  conform(read_green_trips(spark, t.green), GREEN))


def _cleaned_both(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(data_dir)
    window = cleanup.default_window()
    return _union(cleanup.clean_fleet(read_yellow_trips(spark, t.yellow), YELLOW, window),
                  cleanup.clean_fleet(read_green_trips(spark, t.green), GREEN, window))


# --- sources ---------------------------------------------------------------

def scan_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw street-hail fleet trips with their declared column types."""
    return read_yellow_trips(spark, _tables(data_dir).yellow)


def scan_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw outer-area fleet trips with their declared column types."""
    return read_green_trips(spark, _tables(data_dir).green)


def scan_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup, every column as stored text."""
    return read_zone_lookup(spark, _tables(data_dir).zones)


# --- conforming and cleaning -----------------------------------------------

def conform_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street-hail trips in the common trip schema; nothing filtered."""
    return conform(read_yellow_trips(spark, _tables(data_dir).yellow), YELLOW)


def conform_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer-area trips in the common trip schema; nothing filtered."""
    return conform(read_green_trips(spark, _tables(data_dir).green), GREEN)


def filter_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed trips of both fleets whose nine checked charges are present and non-negative."""
    return _non_negative(_conformed_both(spark, data_dir))


def filter_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed trips of both fleets with both times inside the calendar year 2022."""
    return _time_window(_conformed_both(spark, data_dir), cleanup.default_window())


def clean_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street-hail trips conformed and passing the charge and window rules."""
    return cleanup.clean_fleet(read_yellow_trips(spark, _tables(data_dir).yellow), YELLOW,
                               cleanup.default_window())


def clean_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer-area trips conformed and passing the charge and window rules."""
    return cleanup.clean_fleet(read_green_trips(spark, _tables(data_dir).green), GREEN,
                               cleanup.default_window())


def union_fleets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips of both fleets stacked by column name."""
    return _cleaned_both(spark, data_dir)


def attach_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips with the pickup zone's borough, name and service area."""
    zones = read_zone_lookup(spark, _tables(data_dir).zones)
    out = attach_zones(_cleaned_both(spark, data_dir), zones, roles=(("PULocationID", "pickup"),))
    return out.select(*TRIP_COLUMNS, "pickup_borough", "pickup_zone", "pickup_service_zone")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each cleanup stage, so silent row loss is visible."""
    t = _tables(data_dir)
    return cleanup.stage_row_counts(read_yellow_trips(spark, t.yellow),
                                    read_green_trips(spark, t.green),
                                    read_zone_lookup(spark, t.zones), cleanup.default_window())


# --- jobs --------------------------------------------------------------------

def trip_cleanup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleanup job into a fresh folder and read the prepared table back."""
    out = new_run_dir(spark, "prepared")
    cleanup.trip_cleanup_job(spark, _tables(data_dir), out)
    return spark.read.parquet(out)


def trip_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleanup and analysis jobs and read the three reports back, stacked."""
    run = new_run_dir(spark, "analysis")
    prepared_path = f"{run}/prepared"
    cleanup.trip_cleanup_job(spark, _tables(data_dir), prepared_path)
    paths = analysis.ReportPaths.under(f"{run}/reports")
    analysis.trip_analysis_job(spark, prepared_path, paths)
    return analysis.read_reports(spark, paths)


# --- reports -----------------------------------------------------------------

def zone_tipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how much riders tip, per dropoff zone with more than ten trips."""
    return reports.zone_tipping(_prepared(spark, data_dir))


def destination_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean billed total and trip count for every dropoff zone."""
    return reports.destination_fares(_prepared(spark, data_dir))


def route_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean bill, tip and distance for every pair of zone names."""
    return reports.route_popularity(_prepared(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most travelled pairs of zone names."""
    return reports.top_routes(_prepared(spark, data_dir))


# --- summaries -----------------------------------------------------------------

def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per pickup-to-dropoff borough flow."""
    return summaries.borough_flow_matrix(_prepared(spark, data_dir))


def monthly_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, revenue, mean bill, distance and tipping rate per fleet and month."""
    return summaries.monthly_fleet_summary(_prepared(spark, data_dir))


def fare_per_mile_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered fare per mile per pickup borough over plausible trip lengths."""
    return summaries.fare_per_mile_by_borough(_prepared(spark, data_dir))


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips from and to airport service zones per fleet."""
    return summaries.airport_trip_summary(_prepared(spark, data_dir))


def fleet_share_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of each fleet per pickup zone and the outer-area fleet's share."""
    return summaries.fleet_share_by_pickup_zone(_prepared(spark, data_dir))


def passenger_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per recorded passenger count within each fleet."""
    return summaries.passenger_count_distribution(_prepared(spark, data_dir))


def tip_rate_by_hour_and_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tipping rate and tip size by weekday and pickup hour."""
    return summaries.tip_rate_by_hour_and_weekday(_prepared(spark, data_dir))


def speed_by_borough_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip speed per pickup borough and hour of day, over plausible trips."""
    return summaries.speed_by_borough_and_hour(_prepared(spark, data_dir))


def trip_duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per fleet with a negative, zero or over-a-day duration."""
    return summaries.trip_duration_anomalies(_prepared(spark, data_dir))


def implausible_speed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose distance over their duration exceeds 80 miles per hour."""
    return summaries.implausible_speed_trips(_prepared(spark, data_dir))


# --- demand --------------------------------------------------------------------

def hourly_pickup_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone, date and hour."""
    return demand.hourly_pickup_demand(_prepared(spark, data_dir))


def busiest_hour_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour with most pickups for each pickup zone."""
    return demand.busiest_hour_per_zone(_prepared(spark, data_dir))


def zone_daily_demand_rolling_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pickups per zone for every day of 2022 with a trailing 7-day mean."""
    return demand.zone_daily_demand_rolling_avg(_prepared(spark, data_dir), cleanup.default_window())


def month_over_month_zone_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pickups per zone and the change from the month before."""
    return demand.month_over_month_zone_growth(_prepared(spark, data_dir), cleanup.default_window())


def daily_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily billed revenue per fleet with its running total."""
    return demand.daily_revenue_running_total(_prepared(spark, data_dir))


def zone_net_flow_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net inflow per zone and hour of day."""
    return demand.zone_net_flow_by_hour(_prepared(spark, data_dir))


def top_dropoffs_per_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup zone's five most frequent dropoff zones, ties kept."""
    return demand.top_dropoffs_per_pickup_zone(_prepared(spark, data_dir))


# --- routes --------------------------------------------------------------------

def route_fare_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of billed totals on each zone-id route with at least 30 trips."""
    return routes.route_fare_spread(_prepared(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips billed more than three standard deviations from their route's mean."""
    return routes.route_fare_outliers(_prepared(spark, data_dir))


def zone_pair_share_of_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fleet's ten highest-revenue zone-id routes and their share of its revenue."""
    return routes.zone_pair_share_of_revenue(_prepared(spark, data_dir))


def route_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact median trip duration per zone-id route."""
    return routes.route_duration_stats(_prepared(spark, data_dir))


# --- approximate statistics and sampling ---------------------------------------

def approx_fare_quantiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of billed totals per pickup zone."""
    return approx.approx_fare_quantiles_by_zone(_prepared(spark, data_dir))


def approx_distinct_routes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct zone-id routes used on each pickup date."""
    return approx.approx_distinct_routes_per_day(_prepared(spark, data_dir))


def approx_trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration quartiles and 99th percentile per fleet."""
    return approx.approx_trip_duration_quantiles(_prepared(spark, data_dir))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent zone-id routes with their trip counts."""
    return approx.approx_top_routes(_prepared(spark, data_dir))


def stored_daily_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one summary per day; answer the last 7 and 28 days up to each date from the saved rows."""
    saved = f"{new_run_dir(spark, 'daily_sketches')}/days"
    daily_sketches.daily_sketches(_prepared(spark, data_dir)).write.parquet(saved)
    return daily_sketches.trailing_range_summary(spark.read.parquet(saved), cleanup.DEFAULT_END)


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of prepared trips within each fleet."""
    counted = cleanup.counted_prepared_trips(*_raw(spark, data_dir), cleanup.default_window())
    return approx.stratified_trip_sample(counted, copies="copies")


# --- monitoring ----------------------------------------------------------------

def raw_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, range and mean of every raw column per fleet and delivering month."""
    y, g, _ = _raw(spark, data_dir)
    return monitoring.raw_feed_profile(y, g)


def congestion_surcharge_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips per fleet, month and dropoff borough that carry a congestion surcharge."""
    return monitoring.congestion_surcharge_coverage(
        cleanup.prepared_trips(spark, _tables(data_dir), missing_ok=True))


def trip_time_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median trip minutes per pickup borough, weekday and hour."""
    return monitoring.trip_time_by_weekday_and_hour(_prepared(spark, data_dir))


def shared_ride_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides each route would save if trips starting within five minutes were shared two by two."""
    return monitoring.shared_ride_potential(_cleaned_both(spark, data_dir))


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at one moment, per fleet and day, and when that was."""
    return fleet_use.trips_in_progress(_cleaned_both(spark, data_dir))


def vehicles_needed_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest vehicles that could have served each fleet's trips of a day."""
    return fleet_use.vehicles_needed_per_day(_cleaned_both(spark, data_dir))


def faster_by_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct routes that typically take longer than going by way of other zones."""
    return transfers.faster_by_transfer(_cleaned_both(spark, data_dir))


# --- audits --------------------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return cleanup.read_sources(spark, _tables(data_dir))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.label_rejections(*_raw(spark, data_dir), cleanup.default_window())


def rejected_trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared table and the quarantine of dropped rows; read the quarantine back."""
    run = new_run_dir(spark, "quarantine")
    paths = cleanup.cleanup_with_quarantine(spark, _tables(data_dir), f"{run}/prepared",
                                            f"{run}/rejected")
    return spark.read.parquet(paths.rejected)


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped rows per fleet, delivering month and first failed rule."""
    return audit.rejection_summary(audit.rejected_trips(_labelled(spark, data_dir)))


def vendor_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each vendor's raw records the cleanup rejects, per fleet and month."""
    return audit.vendor_quality_by_month(_labelled(spark, data_dir))


def unmatched_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids on cleaned trips that the lookup cannot resolve, with trips lost."""
    return audit.unmatched_location_ids(_cleaned_both(spark, data_dir),
                                        read_zone_lookup(spark, _tables(data_dir).zones))


def zone_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems in the hand-kept zone lookup, one row per lookup row and issue."""
    return audit.zone_lookup_audit(read_zone_lookup(spark, _tables(data_dir).zones))


def late_arriving_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips delivered in a month other than their pickup month, and how late."""
    y, g, _ = _raw(spark, data_dir)
    return audit.late_arriving_trips(y, g)


def duplicate_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated raw records per fleet and delivering month."""
    y, g, _ = _raw(spark, data_dir)
    return audit.duplicate_trip_summary(y, g)


def dedupe_prepared_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared trips with exact repeats collapsed to one row."""
    return cleanup.distinct_prepared_trips(*_raw(spark, data_dir), cleanup.default_window())


def charge_sum_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips whose billed total disagrees with the sum of its charges."""
    y, g, _ = _raw(spark, data_dir)
    return audit.charge_sum_mismatches(y, g)


def refund_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds per fleet and month, and how many reverse a recorded trip."""
    y, g, _ = _raw(spark, data_dir)
    return audit.refund_pairs(y, g)


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix of payment methods per fleet and delivering month over raw records."""
    y, g, _ = _raw(spark, data_dir)
    return audit.payment_type_mix(y, g)


def tipping_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tipping rate and mean tip per fleet and payment method over raw records."""
    y, g, _ = _raw(spark, data_dir)
    return audit.tipping_by_payment_type(y, g)


def prepared_trips_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared table, count violations of its rules and fail on any."""
    out = new_run_dir(spark, "prepared")
    cleanup.trip_cleanup_job(spark, _tables(data_dir), out)
    checks = audit.prepared_trips_invariants(spark.read.parquet(out),
                                             read_zone_lookup(spark, _tables(data_dir).zones),
                                             cleanup.default_window())
    return audit.assert_invariants(checks)


# --- landing and incremental runs ------------------------------------------------

def _land_all(spark: SparkSession, data_dir: str) -> str:
    table = f"{new_run_dir(spark, 'landed')}/trips"
    y, g, _ = _raw(spark, data_dir)
    landing.land_trips(landing.tag_for_landing(y, g), table)
    return table


def land_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both raw fleets partitioned by fleet, year and month; read the table back."""
    return landing.read_landed(spark, _land_all(spark, data_dir))


def reload_trip_month(spark: SparkSession, data_dir: str, month: str = "2022-06") -> DataFrame:
    """Land everything, re-land one month over it and read the whole table back."""
    table = _land_all(spark, data_dir)
    y, g, _ = _raw(spark, data_dir)
    pick = F.col("file_month") == F.lit(month)
    landing.land_trips(landing.tag_for_landing(y.where(pick), g.where(pick)), table, month)
    return landing.read_landed(spark, table)


def read_landed_month(spark: SparkSession, data_dir: str, month: str = "2022-03") -> DataFrame:
    """Land everything and read back one month through partition pruning."""
    year, mon = landing.parse_month(month)
    return landing.read_landed_month(spark, _land_all(spark, data_dir), year, mon)


def incremental_cleanup_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleanup month by month with a ledger of finished months; read back."""
    table = f"{new_run_dir(spark, 'incremental')}/prepared"
    incremental.incremental_cleanup_by_month(spark, _land_all(spark, data_dir), _tables(data_dir).zones, table)
    return incremental.read_prepared_partitioned(spark, table)


def merge_late_trips_by_pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each delivered month into a table partitioned by pickup month; read back."""
    table = f"{new_run_dir(spark, 'by_pickup_month')}/prepared"
    incremental.merge_late_trips_by_pickup_month(spark, _land_all(spark, data_dir), _tables(data_dir).zones, table)
    return incremental.read_prepared_partitioned(spark, table, ("pickup_month",))


def year_to_date_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue the three reports over everything delivered so far, month by month; read all editions back."""
    folder = new_run_dir(spark, "editions")
    landed, zones = _land_all(spark, data_dir), _tables(data_dir).zones
    for month in landing.landed_months(spark, landed):
        editions.issue_edition(incremental.clean_month(spark, landed, zones, month), month, folder)
    return editions.read_editions(spark, folder)


# --- streaming ---------------------------------------------------------------------

def _prepared_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(data_dir)
    return streams.prepared_stream(spark, t.yellow, t.green, t.zones, cleanup.default_window())


def stream_trip_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleanup as a stream to the end of the input; read the prepared table back."""
    run = new_run_dir(spark, "stream_cleanup")
    streams.run_to_end(streams.append_to_table(_prepared_stream(spark, data_dir), f"{run}/prepared",
                                               f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/prepared")


def stream_zone_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream 15-minute pickup counts per zone; read the latest counts back."""
    run = new_run_dir(spark, "stream_demand")
    agg = streams.zone_demand_windows(_prepared_stream(spark, data_dir))
    streams.run_to_end(streams.emit_updates(agg, f"{run}/updates", f"{run}/checkpoint"))
    return streams.latest_versions(spark, f"{run}/updates", ["window_start", "PULocationID"]) \
        .select("window_start", "window_end", "PULocationID", "num_trips")


def stream_dedupe_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw street-hail feed keeping first copies only; read them back."""
    run = new_run_dir(spark, "stream_dedupe")
    raw = stream_sources.yellow_stream(spark, _tables(data_dir).yellow)
    streams.run_to_end(streams.append_to_table(streams.dedupe_stream(raw), f"{run}/first_copies",
                                               f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/first_copies")


def stream_zone_tipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the dropoff-zone tipping report; read its current state back."""
    run = new_run_dir(spark, "stream_tipping")
    state = streams.tipping_state(_prepared_stream(spark, data_dir))
    streams.run_to_end(streams.emit_updates(state, f"{run}/updates", f"{run}/checkpoint",
                                            finish=streams.tipping_batch_report))
    return streams.tipping_report_from_state(
        streams.latest_versions(spark, f"{run}/updates", reports.DROPOFF_KEYS))


# --- graph and models ----------------------------------------------------------------

def zone_flow_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids ranked by weighted PageRank over the route graph."""
    return graph.zone_flow_pagerank(_prepared(spark, data_dir))


def fare_distance_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of metered fare on trip distance per fleet."""
    return models.fare_distance_regression(_prepared(spark, data_dir))


def tip_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tip-likelihood model and score the held-out trips."""
    return models.tip_likelihood_model(_prepared_with_payment(spark, data_dir))


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones clustered by the shape of their 24-hour profile."""
    return models.zone_demand_clusters(_prepared(spark, data_dir))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per zone and hour forecast for the day after the data ends."""
    return models.zone_demand_forecast(_prepared(spark, data_dir))


def demand_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast errors on each of the last seven days of 2022, next to a zero forecast."""
    return models.demand_forecast_backtest(_prepared(spark, data_dir), cleanup.default_window().end)


def tip_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quality of the tip-likelihood model per fleet."""
    return models.tip_model_evaluation(tip_likelihood_model(spark, data_dir))
