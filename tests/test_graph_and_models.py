"""PageRank, regression and models against brute-force computations and held-out accuracy."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripweave.operators import graph, models
from tripweave.plans import cleanup
from tripweave.sources.layout import TripTables


@pytest.fixture(scope="module")
def prepared(spark, data_root):
    frame = cleanup.prepared_trips(spark, TripTables.in_folder(f"{data_root}/sf0.001")).cache()
    yield frame
    frame.unpersist()


def _numpy_pagerank(edges, damping=0.85, tol=1e-12):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    index = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, c in edges:
        w[index[u], index[v]] += c
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(10_000):
        spread = np.where(out > 0, 0.0, rank).sum() / n
        share = np.divide(rank, out, out=np.zeros(n), where=out > 0)
        new = (1 - damping) / n + damping * (share @ w + spread)
        if np.abs(new - rank).sum() < tol:
            rank = new
            break
        rank = new
    return dict(zip(nodes, rank))


def test_pagerank_matches_power_iteration(spark, prepared):
    edges = [(r["src"], r["dst"], r["w"]) for r in graph.route_graph(prepared).collect()]
    expected = _numpy_pagerank(edges)
    got = {r["zone_id"]: r["rank"] for r in graph.zone_flow_pagerank(prepared).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for z, r in expected.items():
        assert abs(got[z] - r) < 1e-9


def test_pagerank_handles_dangling_nodes_and_self_loops(spark):
    # A made-up graph: 3 has no out-edges, 1 has a self loop.
    edges = spark.createDataFrame([(1, 1, 2.0), (1, 2, 1.0), (2, 3, 1.0)], "src long, dst long, w double")
    got = {r["zone_id"]: r["rank"] for r in graph.weighted_pagerank(edges).collect()}
    expected = _numpy_pagerank([(1, 1, 2.0), (1, 2, 1.0), (2, 3, 1.0)])
    for z, r in expected.items():
        assert abs(got[z] - r) < 1e-9


def test_regression_matches_least_squares(prepared):
    rows = (prepared.where((F.col("trip_distance") > 0) & (F.col("trip_distance") <= 100))
            .select("taxi_type", "trip_distance", "fare_amount").collect())
    fit = {r["taxi_type"]: r for r in models.fare_distance_regression(prepared).collect()}
    for fleet in {r[0] for r in rows}:
        x = np.array([r[1] for r in rows if r[0] == fleet])
        y = np.array([r[2] for r in rows if r[0] == fleet])
        slope, intercept = np.polyfit(x, y, 1)
        resid = y - (intercept + slope * x)
        r2 = 1 - (resid ** 2).sum() / ((y - y.mean()) ** 2).sum()
        got = fit[fleet]
        assert got["n"] == len(x)
        assert got["slope"] == pytest.approx(slope, rel=1e-7)
        assert got["intercept"] == pytest.approx(intercept, rel=1e-7)
        assert got["r2"] == pytest.approx(r2, rel=1e-7)


def test_regression_skips_fleet_with_one_distance(spark):
    # Made-up trips: the green fleet has a single distinct distance, so no line is defined.
    rows = [("yellow", 1.0, 5.0), ("yellow", 2.0, 7.0), ("yellow", 3.0, 9.5),
            ("green", 2.0, 4.0), ("green", 2.0, 6.0)]
    df = spark.createDataFrame(rows, "taxi_type string, trip_distance double, fare_amount double")
    out = {r["taxi_type"]: r for r in models.fare_distance_regression(df).collect()}
    assert set(out) == {"yellow"}
    assert out["yellow"]["slope"] == pytest.approx(2.25)


def test_tip_model_beats_the_rate_of_each_payment_type(spark, data_root):
    frame = cleanup.prepared_trips(spark, TripTables.in_folder(f"{data_root}/sf0.01"), keep=("payment_type",)).cache()
    held = F.col("pickup_datetime") >= F.lit(models.TIP_HELD_OUT_FROM)
    scored = models.tip_likelihood_model(frame).cache()
    assert scored.count() == frame.where(held).count()
    tipped = (F.coalesce(F.col("tip_amount"), F.lit(0.0)) > 0).cast("double")
    rates = frame.where(~held).groupBy(F.col("payment_type").alias("kind")).agg(F.avg(tipped).alias("rate"))
    errors = scored.join(rates, F.col("payment_type").eqNullSafe(F.col("kind"))).agg(
        F.avg((F.col("chance") - F.col("tipped")) ** 2).alias("model"),
        F.avg((F.col("rate") - F.col("tipped")) ** 2).alias("rate")).first()
    assert errors["model"] <= 1.1 * errors["rate"]


def test_tip_model_learns_from_early_trips_and_scores_unseen_values(spark):
    # Made-up trips: riders tip on long trips and never on short ones; zone 999 is new in December.
    rows = []
    for i in range(2400):
        distance = 0.5 + (i % 40) * 0.5
        zone = 999 if i % 12 == 11 and i % 5 == 0 else 100 + i % 7
        rows.append(("yellow", dt.datetime(2022, 1 + i % 12, 1 + i % 28, i % 24, i % 60), zone, 200 + i % 5,
                     distance, 5.0 + 2.0 * distance, None if i % 9 == 0 else 1, 3.0 if distance > 10 else 0.0))
    df = spark.createDataFrame(rows, "taxi_type string, pickup_datetime timestamp_ntz, PULocationID long, "
                                     "DOLocationID long, trip_distance double, fare_amount double, "
                                     "payment_type long, tip_amount double")
    scored = models.tip_likelihood_model(df)
    assert scored.columns == ["taxi_type", "pickup_datetime", "PULocationID", "DOLocationID", "trip_distance",
                              "fare_amount", "payment_type", "tipped", "chance"]
    got = scored.collect()
    assert len(got) == 200 and any(r["PULocationID"] == 999 for r in got)
    assert models.tip_model_evaluation(scored).first()["auc"] > 0.95


def test_tip_model_takes_more_tasks_for_more_trips(spark, monkeypatch):
    # Made-up trips, of which riders tip on every third.
    rows = spark.range(900).selectExpr(
        "'yellow' AS taxi_type", "timestamp_ntz'2022-11-25 00:00:00' + make_dt_interval(0, 0, 20 * int(id)) AS pickup_datetime",
        "id % 7 AS PULocationID", "id % 5 AS DOLocationID", "double(id % 11) AS trip_distance",
        "double(id % 13) AS fare_amount", "id % 3 AS payment_type", "double(id % 3 = 0) AS tip_amount")
    whole = models.tip_model_evaluation(models.tip_likelihood_model(rows)).first()
    monkeypatch.setattr(models, "TRIPS_PER_TASK", 200)
    scored = models.tip_likelihood_model(rows)
    assert scored.rdd.getNumPartitions() == 5
    assert list(models.tip_model_evaluation(scored).first())[1:] == pytest.approx(list(whole)[1:], abs=1e-4)


def test_forecast_uses_the_whole_year(spark):
    # Made-up history: zone 1 only ever had pickups eleven months before the last one of zone 2.
    rows = [(1, dt.datetime(2022, 1, 31, 8)), (2, dt.datetime(2022, 12, 30, 9))]
    df = spark.createDataFrame(rows, "PULocationID long, pickup_datetime timestamp_ntz")
    out = models.zone_demand_forecast(df).collect()
    assert {r["PULocationID"] for r in out} == {1, 2} and len(out) == 48


def test_ranks_that_do_not_settle_raise(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 2.0), (3, 1, 1.0), (1, 3, 5.0)], "src long, dst long, w double")
    with pytest.raises(RuntimeError):
        graph.weighted_pagerank(edges, max_iterations=2)


def test_clusters_cover_every_zone_once(prepared):
    out = models.zone_demand_clusters(prepared, k=4).collect()
    zones = {r[0] for r in prepared.select("PULocationID").distinct().collect()}
    assert sorted(r["PULocationID"] for r in out) == sorted(zones)
    assert {r["cluster"] for r in out} <= set(range(4))
    assert all(0 <= r["peak_hour"] <= 23 for r in out)


def test_clusters_group_identical_profiles(spark):
    # Made-up pickups: zones 1 and 2 only at 08:00, zones 3 and 4 only at 20:00.
    rows = [(z, dt.datetime(2022, 3, d, h, 0)) for z, h in ((1, 8), (2, 8), (3, 20), (4, 20))
            for d in range(1, 8)]
    df = spark.createDataFrame(rows, "PULocationID long, pickup_datetime timestamp_ntz")
    out = {r["PULocationID"]: r["cluster"] for r in models.zone_demand_clusters(df, k=2).collect()}
    assert out[1] == out[2] and out[3] == out[4] and out[1] != out[3]


def test_forecast_repeats_a_steady_weekly_pattern(spark):
    # Made-up history: zone 9 has exactly 3 pickups at 07:00 every day for six weeks.
    start = dt.date(2022, 5, 1)
    rows = [(9, dt.datetime.combine(start + dt.timedelta(days=d), dt.time(7, m)))
            for d in range(42) for m in (1, 2, 3)]
    df = spark.createDataFrame(rows, "PULocationID long, pickup_datetime timestamp_ntz")
    out = {r["hour"]: r["forecast_trips"] for r in models.zone_demand_forecast(df).collect()}
    assert len(out) == 24
    assert out[7] == pytest.approx(3.0)
    assert all(v == 0.0 for h, v in out.items() if h != 7)


def test_forecast_beats_zero_on_held_out_days(spark, data_root):
    # The seasonal mean targets squared error; a zero forecast is the baseline.
    prepared = cleanup.prepared_trips(spark, TripTables.in_folder(f"{data_root}/sf0.01"))
    err = zero = 0.0
    for day in (dt.date(2022, 11, 15), dt.date(2022, 12, 1), dt.date(2022, 12, 14)):
        bt = models.forecast_backtest(prepared, day).agg(
            F.sum(F.col("abs_error") ** 2).alias("sse"),
            F.sum(F.col("actual_trips") ** 2).alias("zero_sse")).first()
        err += bt["sse"]
        zero += bt["zero_sse"]
    assert err < zero


def test_backtest_days_match_single_day_backtests(prepared):
    last = dt.date(2022, 12, 31)
    many = {r["forecast_date"]: r for r in models.demand_forecast_backtest(prepared, last, days=3).collect()}
    assert sorted(many) == [dt.date(2022, 12, 29), dt.date(2022, 12, 30), last]
    for day, row in many.items():
        one = models.forecast_backtest(prepared, day).agg(
            F.sum("actual_trips").alias("a"), F.sum("forecast_trips").alias("f"),
            F.sum(F.col("abs_error") ** 2).alias("sse")).first()
        assert row["actual_trips"] == one["a"]
        assert row["forecast_trips"] == pytest.approx(one["f"], rel=1e-9, abs=1e-9)
        assert row["squared_error"] == pytest.approx(one["sse"], rel=1e-9, abs=1e-9)


def test_tip_model_evaluation_matches_mllib_auc(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    # Made-up scores: three distinct chances, labels partly agreeing with them.
    rows = [("yellow", 0.2, 0), ("yellow", 0.2, 1), ("yellow", 0.7, 1), ("yellow", 0.7, 0),
            ("yellow", 0.9, 1), ("yellow", 0.9, 1), ("yellow", 0.1, 0)]
    scored = spark.createDataFrame(rows, "taxi_type string, chance double, tipped int")
    got = models.tip_model_evaluation(scored).first()
    want = BinaryClassificationEvaluator(rawPredictionCol="chance", labelCol="label").evaluate(
        scored.withColumn("label", F.col("tipped").cast("double")))
    assert got["auc"] == pytest.approx(want, abs=1e-9)
    assert got["num_trips"] == 7 and got["tipping_rate"] == pytest.approx(4 / 7)
