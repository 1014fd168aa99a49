"""Answers from saved daily summaries against exact ones over the same trips."""

import datetime as dt
from collections import defaultdict

import pytest

from tripweave.plans import cleanup, runs
from tripweave.sources.layout import TripTables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranges_lie_within_the_stated_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    days = defaultdict(list)
    for r in (cleanup.prepared_trips(spark, TripTables.in_folder(data_dir))
              .select("pickup_datetime", "total_amount", "PULocationID", "DOLocationID").collect()):
        days[r.pickup_datetime.date()].append((r.total_amount, r.PULocationID, r.DOLocationID))
    got = {(r.end_date, r.days): r for r in runs.stored_daily_sketches(spark, data_dir).collect()}
    ranges = 0
    for end in (dt.date(2022, 1, 1) + dt.timedelta(days=k) for k in range(365)):
        for length in (7, 28):
            trips = [t for k in range(length) for t in days.get(end - dt.timedelta(days=k), [])]
            if not trips:
                continue
            ranges += 1
            row, totals, n = got[end, length], [t[0] for t in trips], len(trips)
            assert row.num_trips == n
            for q, answer in ((0.5, row.p50_total), (0.9, row.p90_total)):
                below, upto = sum(t < answer for t in totals), sum(t <= answer for t in totals)
                assert below < upto, "the answer is one of the totals"
                assert below + 1 - q * n <= 0.02 * n + 1 and q * n - upto <= 0.02 * n + 1
            routes = len({t[1:] for t in trips})
            assert abs(row.approx_routes - routes) <= 0.05 * routes
    assert len(got) == ranges
