"""Jobs that write and read back tables, against DuckDB statements of what they must contain."""

import pytest

from tests.compare import assert_same_rows, duck_columns, duck_rows, spark_rows
from tripweave.operators import reports
from tripweave.plans import analysis, cleanup, editions, runs
from tripweave.sources import landing
from tripweave.streaming import jobs as stream_jobs

CASES = {
    "trip_analysis_job": (runs.trip_analysis_job, analysis.ANALYSIS_REPORTS_SQL),
    "land_trips_by_month": (runs.land_trips_by_month, landing.LANDED_TRIPS_SQL),
    "reload_trip_month": (runs.reload_trip_month, landing.LANDED_TRIPS_SQL),
    "read_landed_month": (runs.read_landed_month, landing.LANDED_MARCH_SQL),
    "incremental_cleanup_by_month": (runs.incremental_cleanup_by_month, cleanup.PREPARED_TRIPS_SQL),
    "merge_late_trips_by_pickup_month": (runs.merge_late_trips_by_pickup_month, cleanup.PREPARED_TRIPS_SQL),
    "year_to_date_reports": (runs.year_to_date_reports, editions.YEAR_TO_DATE_REPORTS_SQL),
    "stream_trip_cleanup": (runs.stream_trip_cleanup, cleanup.PREPARED_TRIPS_SQL),
    "stream_dedupe_raw_trips": (runs.stream_dedupe_raw_trips, "SELECT DISTINCT * FROM yellow_trips"),
    "stream_zone_demand_windows": (runs.stream_zone_demand_windows,
                                   cleanup.over_prepared(stream_jobs.ZONE_DEMAND_WINDOWS_SQL)),
    "stream_zone_tipping": (runs.stream_zone_tipping, cleanup.over_prepared(reports.ZONE_TIPPING_SQL)),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_output_matches_duckdb(spark, data_root, name):
    run, sql = CASES[name]
    data_dir = f"{data_root}/sf0.001"
    df = run(spark, data_dir)
    assert df.columns == duck_columns(data_dir, sql)
    assert_same_rows(spark_rows(df), duck_rows(data_dir, sql))


def test_analysis_job_writes_sorted_reports_and_the_input_count(spark, data_root, scratch):
    from tripweave.sources.layout import TripTables

    tables = TripTables.in_folder(f"{data_root}/sf0.001")
    counts = cleanup.trip_cleanup_job(spark, tables, f"{scratch}/prepared")
    paths = analysis.ReportPaths.under(f"{scratch}/reports")
    assert analysis.trip_analysis_job(spark, f"{scratch}/prepared", paths) == counts.prepared
    assert spark.read.parquet(paths.input_rows).first()["num_rows"] == counts.prepared
    recorded = {r["stage"]: r["num_rows"] for r in spark.read.parquet(f"{scratch}/prepared/_row_counts").collect()}
    assert recorded == {"raw_yellow": counts.raw_yellow, "raw_green": counts.raw_green,
                        "prepared": counts.prepared}
    fares = [r["avg_fare"] for r in spark.read.parquet(paths.fares).collect()]
    assert sum(r["num_trips"] for r in spark.read.parquet(paths.routes).collect()) == counts.prepared
    assert len(fares) > 1
