"""Results do not depend on the session time zone or on ANSI mode."""

import pytest

from tests.compare import assert_same_rows, duck_rows, spark_rows
from tripweave.operators import demand, reports, summaries
from tripweave.plans import cleanup, runs
from tripweave.streaming import jobs as stream_jobs

P = cleanup.over_prepared

CASES = {
    "trip_cleanup_job": (runs.trip_cleanup_job, cleanup.PREPARED_TRIPS_SQL),
    "monthly_fleet_summary": (runs.monthly_fleet_summary, P(summaries.MONTHLY_FLEET_SUMMARY_SQL)),
    "tip_rate_by_hour_and_weekday": (runs.tip_rate_by_hour_and_weekday,
                                     P(summaries.TIP_RATE_BY_HOUR_AND_WEEKDAY_SQL)),
    "hourly_pickup_demand": (runs.hourly_pickup_demand, P(demand.HOURLY_PICKUP_DEMAND_SQL)),
    "zone_daily_demand_rolling_avg": (runs.zone_daily_demand_rolling_avg,
                                      P(demand.ZONE_DAILY_DEMAND_ROLLING_AVG_SQL)),
    "stream_zone_demand_windows": (runs.stream_zone_demand_windows,
                                   P(stream_jobs.ZONE_DEMAND_WINDOWS_SQL)),
    "zone_tipping": (runs.zone_tipping, P(reports.ZONE_TIPPING_SQL)),
}


@pytest.fixture()
def other_settings(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    for key, value in saved.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_rows_in_another_zone_without_ansi(other_settings, data_root, name):
    run, sql = CASES[name]
    data_dir = f"{data_root}/sf0.001"
    assert_same_rows(spark_rows(run(other_settings, data_dir)), duck_rows(data_dir, sql))
