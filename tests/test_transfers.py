"""Ways over other zones on made-up trips, against Floyd and Warshall's method."""

import datetime as dt
import random
from collections import defaultdict
from itertools import product
from statistics import median

import pytest

from tripweave.operators.transfers import faster_by_transfer

SCHEMA = "PULocationID bigint, DOLocationID bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, fare double"
NOON = dt.datetime(2022, 5, 1, 12)


def made_up_trips(seed, n=900, zones=9):
    """Trips among few zones, the direct ones often slow; some repeated, backwards, unknown or incomplete."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        a, b = rng.choice([*range(1, zones + 1), 264]), rng.choice([*range(1, zones + 1), None])
        seconds = rng.choice([-5, 0, 60]) if rng.random() < 0.1 else 10 * abs(a - (b or 0)) ** 2 + rng.randrange(30)
        rows.append((a, b, NOON, NOON + dt.timedelta(seconds=seconds), rng.choice([1.0, None])))
    return rows + rows[:200] + [(1, 2, None, NOON, 1.0), (1, 2, NOON, None, 1.0)]


def plain(rows, min_trips):
    times = defaultdict(list)
    for a, b, start, end, _ in set(rows):
        if a and b and a != b and max(a, b) <= 263 and start and end and end > start:
            times[a, b].append((end - start).total_seconds())
    legs = {pair: median(t) for pair, t in times.items() if len(t) >= min_trips}
    zones = {z for pair in legs for z in pair}
    best = dict(legs)
    for via, a, b in product(zones, zones, zones):
        if a != b and (a, via) in best and (via, b) in best:
            best[a, b] = min(best.get((a, b), float("inf")), best[a, via] + best[via, b])
    return {(*pair, t, best[pair]) for pair, t in legs.items() if best[pair] < t}


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_floyd_warshall(spark, seed):
    rows = made_up_trips(seed)
    got = [tuple(r) for r in faster_by_transfer(spark.createDataFrame(rows, SCHEMA), 5).collect()]
    assert len(got) > 5 and len(got) == len(set(got)) and set(got) == plain(rows, 5)


def test_no_trips_give_no_rows(spark):
    assert faster_by_transfer(spark.createDataFrame([], SCHEMA)).count() == 0
