"""Fleet use on made-up trips, against a plain sweep and an exhaustive matching."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from tripweave.operators.fleet_use import trips_in_progress, vehicles_needed_per_day

SCHEMA = ("taxi_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
          "PULocationID bigint, DOLocationID bigint")
NOON = dt.datetime(2022, 5, 1, 12)


def made_up_trips(seed, n):
    """Trips in few zones with many equal times, some over midnight, repeated, backwards or incomplete."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        start = NOON + dt.timedelta(minutes=5 * rng.randrange(-160, 300), seconds=rng.choice([0, 0, 1]))
        end = start + dt.timedelta(minutes=rng.choice([-5, 0, 5, 10, 25, 30, 300, 3000]))
        rows.append((rng.choice(["yellow", "green"]), start, end, rng.choice([1, 2, 3, 264, None]), rng.choice([1, 2, 3, 264, None])))
    return rows + rows[:10] + [("green", None, NOON, 1, 1), ("green", NOON, None, 1, 1)]


def forward(rows):
    return {r for r in rows if r[1] and r[2] and r[2] > r[1]}


def plain_peaks(rows):
    found = {}
    for taxi, day in {(r[0], (r[1] + dt.timedelta(days=k)).date()) for r in forward(rows) for k in range(4)}:
        midnight = dt.datetime.combine(day, dt.time())
        moments = {midnight} | {r[1] for r in forward(rows) if r[1].date() == day}
        peaks = [(-sum(r[0] == taxi and r[1] <= m < r[2] for r in forward(rows)), m) for m in moments]
        if min(peaks)[0]:
            found[taxi, day] = (-min(peaks)[0], min(peaks)[1])
    return found


def plain_vehicles(rows):
    """Trips less the largest matching, found by augmenting paths."""
    days = defaultdict(list)
    for r in forward(rows):
        days[r[0], r[1].date()].append(r)
    found = {}
    for key, trips in days.items():
        after = [[j for j, b in enumerate(trips) if a[4] == b[3] and a[4] is not None and 1 <= a[4] <= 263
                  and dt.timedelta() <= b[1] - a[2] <= dt.timedelta(minutes=30)] for a in trips]
        taken = {}

        def match(i, seen):
            for j in after[i]:
                if j not in seen:
                    seen.add(j)
                    if j not in taken or match(taken[j], seen):
                        taken[j] = i
                        return True
            return False

        found[key] = (len(trips), len(trips) - sum(match(i, set()) for i in range(len(trips))))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_peaks_equal_a_plain_sweep(spark, seed):
    rows = made_up_trips(seed, 150)
    got = trips_in_progress(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert {tuple(r[:2]): tuple(r[2:]) for r in got.collect()} == plain_peaks(rows)


@pytest.mark.parametrize("seed, ranges", [(3, 1), (4, 4), (5, 24)])
def test_vehicles_equal_the_largest_matching(spark, seed, ranges):
    rows = made_up_trips(seed, 400)
    got = vehicles_needed_per_day(spark.createDataFrame(rows, SCHEMA).repartition(3), ranges=ranges)
    assert {tuple(r[:2]): tuple(r[2:]) for r in got.collect()} == plain_vehicles(rows)


def test_no_trips_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trips_in_progress(none).count() == 0 and vehicles_needed_per_day(none).count() == 0
