"""Models over prepared trips: fare-distance regression, tip likelihood, demand profiles, forecasts.

The regression is closed-form from streaming moments (``covar_pop``,
``var_pop``, ``corr``), which Spark merges across tasks, so it is one
aggregation.  The classifier and the clustering use Spark MLlib estimators,
whose training passes are distributed tree aggregations over the rows.  The
forecast is a seasonal average computed with aggregations only.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripweave.operators.reports import tipped
from tripweave.workspace import checkpoint_root

MAX_REGRESSION_DISTANCE = 100.0


def fare_distance_regression(prepared: DataFrame, max_distance: float = MAX_REGRESSION_DISTANCE) -> DataFrame:
    """Least-squares line ``fare_amount = intercept + slope * trip_distance`` per fleet.

    Uses trips with ``0 < trip_distance <= max_distance``; fleets with fewer
    than two distinct distances have no unique line and are left out.
    ``r2`` is the share of fare variance the line explains (the squared
    correlation), NULL when every fare is the same.
    """
    x, y = F.col("trip_distance"), F.col("fare_amount")
    used = prepared.where((x > 0) & (x <= F.lit(float(max_distance))))
    fit = (used.groupBy("taxi_type")
           .agg(F.count(F.lit(1)).alias("n"),
                F.min(x).alias("_xmin"), F.max(x).alias("_xmax"),
                F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
                F.covar_pop(x, y).alias("_cxy"), F.var_pop(x).alias("_vx"),
                F.var_pop(y).alias("_vy"))
           .where(F.col("_xmin") < F.col("_xmax")))
    slope = F.col("_cxy") / F.col("_vx")
    r2 = F.when(F.col("_vy") > 0, F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return fit.select("taxi_type", "n", (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                      slope.alias("slope"), r2.alias("r2"))


# --- tip likelihood ------------------------------------------------------------

TIP_CATEGORIES = ["hour", "weekday", "PULocationID", "DOLocationID", "payment_type", "taxi_type"]
TIP_AMOUNTS = ["trip_distance", "fare_amount"]
# Trips picked up from this day on are held out by default.
TIP_HELD_OUT_FROM = dt.date(2022, 12, 1)
# Trips that one task holds in each training pass.
TRIPS_PER_TASK = 500_000


def tip_likelihood_model(prepared: DataFrame, held_out_from: dt.date = TIP_HELD_OUT_FROM,
                         max_iterations: int = 500) -> DataFrame:
    """Train a logistic model of P(tipped) on earlier trips and score those from ``held_out_from`` on.

    Hour, weekday, zones, payment type and fleet each have one weight per value;
    a value not seen in training, and a missing amount, weigh nothing.  Distance
    and fare enter on a log scale.  ``prepared`` must still have its
    ``payment_type``, which tipping depends on most.  Returns the held-out rows
    with ``tipped`` (0 or 1) and its estimated ``chance``.  Scores are built-in
    expressions over the fitted weights, so scoring is a plain projection.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    pickup = F.col("pickup_datetime")
    values = {"hour": F.hour(pickup), "weekday": F.weekday(pickup)}
    texts = {f"{c}_text": F.coalesce(values.get(c, F.col(c)).cast("string"), F.lit("none")) for c in TIP_CATEGORIES}
    logs = {f"{c}_log": F.coalesce(F.log1p(F.greatest(F.col(c), F.lit(0.0))), F.lit(0.0)) for c in TIP_AMOUNTS}
    rows = prepared.select("taxi_type", "pickup_datetime", "PULocationID", "DOLocationID", *TIP_AMOUNTS,
                           "payment_type", tipped().cast("int").alias("tipped"))
    checkpoint_root(prepared.sparkSession)
    # Every pass reads a partition whole, so there are more of them when there are more trips.
    tasks = max(1, math.ceil(rows.count() / TRIPS_PER_TASK))
    rows = rows.repartition(tasks, "pickup_datetime").withColumns(texts | logs).checkpoint(eager=True)

    places, vectors = [f"{c}_place" for c in TIP_CATEGORIES], [f"{c}_vector" for c in TIP_CATEGORIES]
    # The last place is that of unseen values; the encoder gives it no weight.
    indexer = StringIndexer(inputCols=list(texts), outputCols=places, handleInvalid="keep",
                            stringOrderType="alphabetAsc")
    regression = LogisticRegression(labelCol="tipped", maxIter=max_iterations, regParam=0.001)
    model = Pipeline(stages=[indexer, OneHotEncoder(inputCols=places, outputCols=vectors),
                             VectorAssembler(inputCols=vectors + list(logs), outputCol="features"),
                             regression]).fit(rows.where(pickup < F.lit(held_out_from)))
    fitted = model.stages[-1]
    if fitted.summary.totalIterations >= max_iterations:
        raise RuntimeError(f"the tip model did not converge in {max_iterations} iterations")

    weights = [float(w) for w in fitted.coefficients]
    score = F.lit(float(fitted.intercept))
    for text, labels in zip(texts, model.stages[0].labelsArray, strict=True):
        own, weights = weights[:len(labels)], weights[len(labels):]
        by_value = F.create_map(*[F.lit(x) for pair in zip(labels, own, strict=True) for x in pair])
        score = score + F.coalesce(F.try_element_at(by_value, F.col(text)), F.lit(0.0))
    for name, weight in zip(logs, weights, strict=True):
        score = score + F.col(name) * F.lit(weight)
    return (rows.where(pickup >= F.lit(held_out_from))
            .withColumn("chance", 1.0 / (1.0 + F.exp(-score))).drop(*texts, *logs))


# --- demand profiles ---------------------------------------------------------------

def zone_hour_profiles(prepared: DataFrame) -> DataFrame:
    """Per pickup zone: total pickups and the share of them in each hour of the day (24 columns)."""
    counts = (prepared.withColumn("hour", F.hour("pickup_datetime"))
              .groupBy("PULocationID").pivot("hour", list(range(24))).agg(F.count(F.lit(1))))
    hours = [str(h) for h in range(24)]
    counts = counts.na.fill(0, subset=hours)
    total = sum((F.col(h) for h in hours), F.lit(0))
    return counts.select("PULocationID", total.alias("total_trips"),
                         *[(F.col(h) / total).alias(f"h{int(h):02d}") for h in hours])


def zone_demand_clusters(prepared: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Cluster pickup zones by the shape of their 24-hour pickup profile (k-means on hourly shares).

    Returns each zone's cluster, its total pickups and its busiest hour.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    checkpoint_root(prepared.sparkSession)
    profiles = zone_hour_profiles(prepared).checkpoint()
    share_cols = [f"h{h:02d}" for h in range(24)]
    features = VectorAssembler(inputCols=share_cols, outputCol="features").transform(profiles)
    n_zones = features.count()
    model = KMeans(k=max(1, min(k, n_zones)), seed=seed, maxIter=50, featuresCol="features",
                   predictionCol="cluster").fit(features)
    peak = F.array_position(F.array(*[F.col(c) for c in share_cols]),
                            F.greatest(*[F.col(c) for c in share_cols])) - 1
    return model.transform(features).select("PULocationID", F.col("cluster").cast("int"),
                                            "total_trips", peak.cast("int").alias("peak_hour"))


# --- next-day demand forecast --------------------------------------------------------

# 52 whole weeks, so each weekday counts equally often.
YEAR_DAYS = 364


def _pickup_hours(prepared: DataFrame) -> DataFrame:
    return prepared.select("PULocationID", F.to_date("pickup_datetime").alias("d"),
                           F.hour("pickup_datetime").alias("hour"))


def forecasts_for(rows: DataFrame, targets: list[dt.date], history_days: int = YEAR_DAYS) -> DataFrame:
    """Forecast pickups per zone and hour for several target days in one pass.

    For each target the forecast is the zone's share of all pickups over the
    ``history_days`` days before it, times the city-wide mean pickups in each
    hour on the target's weekday over the same days.  Both parts pool many
    trips, so sparse zones get smooth forecasts.  If the history starts later,
    the mean is over the weeks since its first pickup.  Each pickup row is expanded
    into the targets whose history contains it (at most ``len(targets)``), so
    all targets share one scan and one aggregation.
    """
    if not targets:
        raise ValueError("no target days")
    wanted = F.array(*[F.lit(t) for t in targets])
    in_history = F.filter(wanted, lambda t: (F.col("d") >= F.date_sub(t, history_days)) & (F.col("d") < t))
    history = rows.select("PULocationID", "d", "hour", F.explode(in_history).alias("target"))
    city_hour = (history.where(F.dayofweek("d") == F.dayofweek("target"))
                 .groupBy("target", "hour")
                 .agg(F.count(F.lit(1)).alias("city_trips")))
    zone_trips = (history.groupBy("target", "PULocationID")
                  .agg(F.count(F.lit(1)).alias("zone_trips"), F.min("d").alias("first")))
    every = Window.partitionBy("target")
    weeks = F.ceil(F.date_diff("target", F.min("first").over(every)) / 7)
    shares = zone_trips.select("target", "PULocationID",
                               (F.col("zone_trips") / F.sum("zone_trips").over(every) / weeks).alias("share"))
    grid = shares.select("target", "PULocationID", "share",
                         F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return (grid.join(city_hour, ["target", "hour"], "left")
            .select("PULocationID", F.col("target").alias("forecast_date"), "hour",
                    (F.col("share") * F.coalesce(F.col("city_trips"), F.lit(0))).alias("forecast_trips")))


def zone_demand_forecast(prepared: DataFrame, target: dt.date | None = None,
                         history_days: int = YEAR_DAYS) -> DataFrame:
    """Forecast pickups per zone and hour of day for ``target`` (default: the day after the last pickup).

    Every zone with pickups in the history gets all 24 hours; see ``forecasts_for``.
    """
    rows = _pickup_hours(prepared)
    if target is None:
        last = rows.agg(F.max("d")).first()[0]
        if last is None:
            return rows.select("PULocationID", F.col("d").alias("forecast_date"), "hour",
                               F.lit(0.0).alias("forecast_trips")).limit(0)
        target = last + dt.timedelta(days=1)
    return forecasts_for(rows, [target], history_days)


def forecast_backtest(prepared: DataFrame, target: dt.date, history_days: int = YEAR_DAYS) -> DataFrame:
    """Forecast a day that already happened and compare with what happened.

    Returns per zone and hour the forecast, the actual pickups and the
    absolute error, so accuracy can be measured on held-out days.
    """
    forecast = zone_demand_forecast(prepared.where(F.to_date("pickup_datetime") < F.lit(target)),
                                    target, history_days)
    actual = (prepared.where(F.to_date("pickup_datetime") == F.lit(target))
              .groupBy("PULocationID", F.hour("pickup_datetime").alias("hour"))
              .agg(F.count(F.lit(1)).alias("actual_trips")))
    return (forecast.join(actual, ["PULocationID", "hour"], "full")
            .select("PULocationID", "hour",
                    F.coalesce(F.col("forecast_trips"), F.lit(0.0)).alias("forecast_trips"),
                    F.coalesce(F.col("actual_trips"), F.lit(0)).alias("actual_trips"))
            .withColumn("abs_error", F.abs(F.col("forecast_trips") - F.col("actual_trips"))))


def demand_forecast_backtest(prepared: DataFrame, last_day: dt.date, days: int = 7,
                             history_days: int = YEAR_DAYS) -> DataFrame:
    """Forecast each of the ``days`` days up to ``last_day`` from the days before it and score it.

    One row per forecast day: actual and forecast pickups, the sum of squared
    and of absolute errors over zones and hours, and the same errors of a
    forecast of zero, the baseline any forecaster must beat.
    """
    targets = [last_day - dt.timedelta(days=i) for i in range(days - 1, -1, -1)]
    rows = _pickup_hours(prepared)
    forecast = forecasts_for(rows, targets, history_days)
    actual = (rows.where(F.col("d").isin(targets))
              .groupBy(F.col("d").alias("forecast_date"), "PULocationID", "hour")
              .agg(F.count(F.lit(1)).alias("actual_trips")))
    both = (forecast.join(actual, ["forecast_date", "PULocationID", "hour"], "full")
            .select("forecast_date",
                    F.coalesce(F.col("forecast_trips"), F.lit(0.0)).alias("f"),
                    F.coalesce(F.col("actual_trips"), F.lit(0)).cast("double").alias("a")))
    err = F.col("f") - F.col("a")
    return (both.groupBy("forecast_date")
            .agg(F.sum("a").cast("bigint").alias("actual_trips"),
                 F.sum("f").alias("forecast_trips"),
                 F.sum(err * err).alias("squared_error"),
                 F.sum(F.abs(err)).alias("absolute_error"),
                 F.sum(F.col("a") * F.col("a")).alias("zero_squared_error"),
                 F.sum("a").alias("zero_absolute_error")))


# --- model evaluation ------------------------------------------------------------------

SCORE_BINS = 1000


def tip_model_evaluation(scored: DataFrame, bins: int = SCORE_BINS) -> DataFrame:
    """Held-out quality of the tip model per fleet: AUC, log loss, mean prediction and tipping rate.

    The area under the ROC curve comes from a histogram of predicted chances
    in ``bins`` equal-width bins (positives and negatives per bin, ties within
    a bin counted as half), so the ranking is an aggregation plus a window over
    at most ``bins`` rows per fleet instead of a sort of all trips.
    """
    p = F.least(F.greatest(F.col("chance"), F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col("tipped").cast("double")
    loss = -(y * F.log(p) + (1 - y) * F.log(1 - p))
    summary = (scored.groupBy("taxi_type")
               .agg(F.count(F.lit(1)).alias("num_trips"), F.avg(loss).alias("log_loss"),
                    F.avg("chance").alias("mean_prediction"),
                    F.avg(y).alias("tipping_rate")))
    bin_of = F.least(F.floor(F.col("chance") * bins), F.lit(bins - 1)).cast("int")
    hist = (scored.groupBy("taxi_type", bin_of.alias("bin"))
            .agg(F.sum(y).alias("pos"), F.sum(1 - y).alias("neg")))
    below = (Window.partitionBy("taxi_type").orderBy("bin")
             .rowsBetween(Window.unboundedPreceding, -1))
    pairs = hist.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0.0)))
    auc = (pairs.groupBy("taxi_type")
           .agg(F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_wins"),
                F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"))
           .select("taxi_type", F.when((F.col("_pos") > 0) & (F.col("_neg") > 0),
                                       F.col("_wins") / (F.col("_pos") * F.col("_neg"))).alias("auc")))
    return summary.join(auc, "taxi_type").select("taxi_type", "num_trips", "auc", "log_loss",
                                                 "mean_prediction", "tipping_rate")


FARE_DISTANCE_REGRESSION_SQL = """
SELECT taxi_type, count(*) AS n, regr_intercept(fare_amount, trip_distance) AS intercept,
       regr_slope(fare_amount, trip_distance) AS slope,
       CASE WHEN var_pop(fare_amount) > 0 THEN regr_r2(fare_amount, trip_distance) END AS r2
FROM prepared WHERE trip_distance > 0 AND trip_distance <= 100
GROUP BY taxi_type HAVING min(trip_distance) < max(trip_distance)
"""

# DuckDB statement of the default next-day forecast over a relation named ``prepared``.
ZONE_DEMAND_FORECAST_SQL = """
WITH r AS (SELECT PULocationID, CAST(pickup_datetime AS DATE) AS d,
                  CAST(hour(pickup_datetime) AS INTEGER) AS hour FROM prepared),
t AS (SELECT max(d) + 1 AS target FROM r),
h AS (SELECT r.* FROM r, t WHERE r.d >= t.target - 364 AND r.d < t.target),
city AS (SELECT hour, count(*) / any_value((SELECT ceil((max(t.target) - min(h.d)) / 7.0) FROM h, t)) AS city_rate FROM h, t WHERE (t.target - h.d) % 7 = 0 GROUP BY hour),
z AS (SELECT PULocationID, count(*) AS n FROM h GROUP BY PULocationID),
s AS (SELECT PULocationID, n / sum(n) OVER () AS share FROM z),
g AS (SELECT s.PULocationID, s.share, CAST(hr.range AS INTEGER) AS hour FROM s CROSS JOIN range(24) hr)
SELECT g.PULocationID, t.target AS forecast_date, g.hour,
       g.share * coalesce(city.city_rate, 0) AS forecast_trips
FROM g CROSS JOIN t LEFT JOIN city ON city.hour = g.hour
"""

# DuckDB statement of the seven-day backtest ending on 2022-12-31, over a relation named ``prepared``.
DEMAND_FORECAST_BACKTEST_SQL = """
WITH r AS (SELECT PULocationID, CAST(pickup_datetime AS DATE) AS d,
                  CAST(hour(pickup_datetime) AS INTEGER) AS hour FROM prepared),
tg AS (SELECT CAST(range AS DATE) AS target FROM range(DATE '2022-12-25', DATE '2023-01-01', INTERVAL 1 DAY)),
h AS (SELECT tg.target, r.* FROM r JOIN tg ON r.d >= tg.target - 364 AND r.d < tg.target),
wk AS (SELECT target, ceil((target - min(d)) / 7.0) AS weeks FROM h GROUP BY target),
city AS (SELECT target, hour, count(*) / any_value(weeks) AS city_rate FROM h JOIN wk USING (target)
         WHERE (target - d) % 7 = 0 GROUP BY target, hour),
z AS (SELECT target, PULocationID, count(*) AS n FROM h GROUP BY target, PULocationID),
s AS (SELECT target, PULocationID, n / sum(n) OVER (PARTITION BY target) AS share FROM z),
g AS (SELECT s.*, CAST(hr.range AS INTEGER) AS hour FROM s CROSS JOIN range(24) hr),
f AS (SELECT g.target, g.PULocationID, g.hour, g.share * coalesce(city.city_rate, 0) AS f
      FROM g LEFT JOIN city ON city.target = g.target AND city.hour = g.hour),
a AS (SELECT d AS target, PULocationID, hour, count(*) AS a FROM r
      WHERE d IN (SELECT target FROM tg) GROUP BY d, PULocationID, hour),
b AS (SELECT coalesce(f.target, a.target) AS forecast_date, coalesce(f.f, 0) AS f,
             CAST(coalesce(a.a, 0) AS DOUBLE) AS a
      FROM f FULL JOIN a ON f.target = a.target AND f.PULocationID = a.PULocationID AND f.hour = a.hour)
SELECT forecast_date, CAST(sum(a) AS BIGINT) AS actual_trips, sum(f) AS forecast_trips,
       sum((f - a) * (f - a)) AS squared_error, sum(abs(f - a)) AS absolute_error,
       sum(a * a) AS zero_squared_error, sum(a) AS zero_absolute_error
FROM b GROUP BY forecast_date
"""
