"""Writes into many partitions hold no task's rows in memory to sort them."""

import pytest
from pyspark.sql import DataFrameWriter

from tripweave.plans import cleanup, incremental, runs
from tripweave.sources.layout import TripTables

SETTING = "spark.sql.maxConcurrentOutputFileWriters"
YEAR_OF_BOTH_FLEETS = 24


@pytest.fixture()
def open_partitions(spark, monkeypatch):
    """For each partitioned write, how many partitions a task may write at the same time."""
    seen, partition_by = [], DataFrameWriter.partitionBy

    def noted(self, *columns):
        if columns:
            seen.append(int(spark.conf.get(SETTING)))
        return partition_by(self, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", noted)
    before = spark.conf.get(SETTING)
    yield seen
    assert spark.conf.get(SETTING) == before


@pytest.mark.parametrize("query", [
    "land_trips_by_month",
    "read_landed_month",
    "reload_trip_month",
    "incremental_cleanup_by_month",
    "merge_late_trips_by_pickup_month",
])
def test_tasks_write_partitions_side_by_side(spark, data_root, open_partitions, query):
    getattr(runs, query)(spark, f"{data_root}/sf0.001")
    assert open_partitions and min(open_partitions) >= YEAR_OF_BOTH_FLEETS


def test_cleanup_writes_partitions_side_by_side(spark, data_root, open_partitions, scratch):
    cleanup.trip_cleanup_job(spark, TripTables.in_folder(f"{data_root}/sf0.001"), f"{scratch}/prepared",
                             partition_by=incremental.MONTH_PARTITIONS)
    assert open_partitions and min(open_partitions) >= YEAR_OF_BOTH_FLEETS
