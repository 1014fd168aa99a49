"""Approximate answers checked against brute-force exact answers on small tables."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripweave.functions.time import duration_minutes
from tripweave.operators import approx
from tripweave.plans import cleanup
from tripweave.sources.layout import TripTables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def prepared(request, spark, data_root):
    frame = cleanup.prepared_trips(spark, TripTables.in_folder(f"{data_root}/{request.param}")).cache()
    yield frame
    frame.unpersist()


def _rank_ok(values: list[float], answer: float, q: float, slack: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = sum(1 for v in values if v < answer) + 1
    hi = sum(1 for v in values if v <= answer)
    if hi < lo:
        return False
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= slack * n


def test_fare_quantiles_within_rank_error(prepared):
    exact = {}
    for r in prepared.select("PULocationID", "total_amount").collect():
        exact.setdefault(r[0], []).append(r[1])
    rows = approx.approx_fare_quantiles_by_zone(prepared).collect()
    assert {r["PULocationID"] for r in rows} == set(exact)
    for r in rows:
        values = exact[r["PULocationID"]]
        assert r["num_trips"] == len(values)
        for q, col in ((0.5, "p50_total"), (0.9, "p90_total"), (0.99, "p99_total")):
            assert _rank_ok(values, r[col], q, 0.01), (r, q)


def test_duration_quantiles_within_rank_error(prepared):
    minutes = duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    exact = {}
    for r in (prepared.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))
              .select("taxi_type", minutes.alias("m")).collect()):
        exact.setdefault(r[0], []).append(r[1])
    rows = approx.approx_trip_duration_quantiles(prepared).collect()
    assert {r["taxi_type"] for r in rows} == set(exact)
    for r in rows:
        values = exact[r["taxi_type"]]
        assert r["num_trips"] == len(values)
        for q, col in ((0.25, "p25_minutes"), (0.5, "p50_minutes"), (0.75, "p75_minutes"),
                       (0.99, "p99_minutes")):
            assert _rank_ok(values, r[col], q, 0.01), (r, q)


def test_distinct_routes_within_five_percent(prepared):
    exact = {}
    for r in prepared.select(F.to_date("pickup_datetime").alias("d"), "PULocationID", "DOLocationID").collect():
        exact.setdefault(r["d"], set()).add((r["PULocationID"], r["DOLocationID"]))
    rows = approx.approx_distinct_routes_per_day(prepared).collect()
    assert {r["pickup_date"] for r in rows} == set(exact)
    for r in rows:
        true = len(exact[r["pickup_date"]])
        assert abs(r["approx_routes"] - true) <= 0.05 * true, r


def test_top_routes_counts_and_membership(prepared):
    counts = Counter((r[0], r[1]) for r in prepared.select("PULocationID", "DOLocationID").collect())
    total = sum(counts.values())
    rows = approx.approx_top_routes(prepared).collect()
    assert len(rows) == min(20, len(counts))
    twentieth = sorted(counts.values(), reverse=True)[len(rows) - 1]
    for r in rows:
        key = (r["PULocationID"], r["DOLocationID"])
        assert abs(r["est_trips"] - counts[key]) <= 0.001 * total
        assert counts[key] >= twentieth - 0.002 * total


def test_stratified_sample_is_a_reproducible_bounded_subset(prepared):
    fraction = 0.01
    first = approx.stratified_trip_sample(prepared, fraction, 42)
    # Other partitions and another order of the same rows.
    second = approx.stratified_trip_sample(prepared.repartition(7, "fare_amount"), fraction, 42)
    rows_a = Counter(tuple(r) for r in first.collect())
    rows_b = Counter(tuple(r) for r in second.collect())
    assert rows_a == rows_b
    everything = Counter(tuple(r) for r in prepared.collect())
    assert all(everything[k] >= v for k, v in rows_a.items())
    sizes = Counter(r["taxi_type"] for r in prepared.select("taxi_type").collect())
    kept = Counter(r["taxi_type"] for r in first.select("taxi_type").collect())
    for fleet, n in sizes.items():
        bound = 4 * math.sqrt(n * fraction * (1 - fraction)) + 1
        assert abs(kept.get(fleet, 0) - n * fraction) <= bound
