"""The cleanup stages and the three reports against independent DuckDB statements."""

import pytest

from tests.compare import assert_same_rows, duck_columns, duck_rows, spark_rows
from tripweave.operators import reports
from tripweave.plans import cleanup, runs

CASES = {
    "scan_yellow_trips": (runs.scan_yellow_trips, "SELECT * FROM yellow_trips"),
    "scan_green_trips": (runs.scan_green_trips, "SELECT * FROM green_trips"),
    "scan_zone_lookup": (runs.scan_zone_lookup, "SELECT * FROM taxi_zones"),
    "conform_yellow": (runs.conform_yellow, cleanup.CONFORMED_YELLOW_SQL),
    "conform_green": (runs.conform_green, cleanup.CONFORMED_GREEN_SQL),
    "filter_non_negative": (runs.filter_non_negative, cleanup.NON_NEGATIVE_SQL),
    "filter_time_window": (runs.filter_time_window, cleanup.IN_WINDOW_SQL),
    "clean_yellow": (runs.clean_yellow, cleanup.CLEAN_YELLOW_SQL),
    "clean_green": (runs.clean_green, cleanup.CLEAN_GREEN_SQL),
    "union_fleets": (runs.union_fleets, cleanup.CLEAN_TRIPS_SQL),
    "attach_pickup_zone": (runs.attach_pickup_zone, cleanup.PICKUP_ZONE_SQL),
    "stage_row_counts": (runs.stage_row_counts, cleanup.STAGE_ROW_COUNTS_SQL),
    "zone_tipping": (runs.zone_tipping, cleanup.over_prepared(reports.ZONE_TIPPING_SQL)),
    "destination_fares": (runs.destination_fares,
                          cleanup.over_prepared(reports.DESTINATION_FARES_SQL)),
    "route_popularity": (runs.route_popularity,
                         cleanup.over_prepared(reports.ROUTE_POPULARITY_SQL)),
    "top_routes": (runs.top_routes, cleanup.over_prepared(reports.TOP_ROUTES_SQL)),
    "trip_cleanup_job": (runs.trip_cleanup_job, cleanup.PREPARED_TRIPS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_root, folder, name):
    run, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    df = run(spark, data_dir)
    assert df.columns == duck_columns(data_dir, sql)
    assert_same_rows(spark_rows(df), duck_rows(data_dir, sql))
