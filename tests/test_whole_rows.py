"""Comparing and counting whole rows: what is shuffled, and what a task holds."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tripweave.operators import approx, monitoring, transfers
from tripweave.plans import cleanup
from tripweave.sources.layout import TripTables


def _plan(frame):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        frame.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def sources(spark, data_root):
    return cleanup.read_sources(spark, TripTables.in_folder(f"{data_root}/sf0.001"))


def _cleaned(sources):
    return cleanup.union_fleets(cleanup.clean_fleet(sources[0], cleanup.YELLOW, cleanup.default_window()),
                                cleanup.clean_fleet(sources[1], cleanup.GREEN, cleanup.default_window()))


DISTINCT = {
    "dedupe_prepared_trips": lambda s: cleanup.distinct_prepared_trips(*s, cleanup.default_window()),
    "shared_ride_potential": lambda s: monitoring.shared_ride_potential(_cleaned(s)),
    "faster_by_transfer": lambda s: transfers.typical_legs(_cleaned(s)),
}


@pytest.mark.parametrize("name", DISTINCT)
def test_tasks_that_read_trips_hold_no_distinct_rows(sources, name):
    plan = _plan(DISTINCT[name](sources))
    assert re.search(r"Exchange hashpartitioning[^\n]*\n[^\n]*Union", plan)
    assert not re.search(r"HashAggregate[^\n]*\n[^\n]*Union", plan)


def test_changes_are_found_by_part_as_in_the_whole_table(spark):
    # Made-up rows: in part x a value moves to the other column, in z a copy goes; y stays.
    schema = "part string, a double, b double"
    same = [("x", 1.0, 1.0), ("y", 2.0, None), ("y", 2.0, None), (None, 3.0, 3.0), ("z", 4.0, 4.0)]
    before = spark.createDataFrame([*same, ("x", None, 0.5), ("z", 4.0, 4.0)], schema)
    after = spark.createDataFrame([*same, ("x", 0.5, None)], schema)
    by_part = monitoring.table_changes(before, after, ("part",))
    assert {tuple(r) for r in by_part.collect()} == {
        ("x", None, 0.5, 1, 0), ("x", 0.5, None, 0, 1), ("z", 4.0, 4.0, 2, 1)}
    assert "LeftSemi" in _plan(by_part)


def test_sample_of_counted_trips_is_that_of_all_rows(sources):
    yellow, green, zones = sources
    repeated = (yellow.union(yellow), green, zones.union(zones.where(F.col("LocationID").startswith("1"))))
    counted = cleanup.counted_prepared_trips(*repeated, cleanup.default_window())
    sample = approx.stratified_trip_sample(counted, 0.3, copies="copies")
    plain = approx.stratified_trip_sample(cleanup.prepare_trips(*repeated, cleanup.default_window()), 0.3)
    assert sample.columns == plain.columns
    assert sorted(map(repr, spark_rows(sample))) == sorted(map(repr, spark_rows(plain)))
    assert not re.search(r"HashAggregate\(keys=[^\n]*pickup_zone", _plan(sample))
