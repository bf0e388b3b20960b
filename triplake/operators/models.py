"""Models over gold trips: fare and duration regression, hourly zone demand
forecast and zone clustering by hourly demand profile.

Training uses Spark MLlib, whose tree learners aggregate split statistics across
partitions, so no training set is gathered in one place. Evaluation is a single
distributed aggregation (approximate median of absolute errors).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.operators.approx import QUANTILE_ACCURACY

FARE_FEATURES = [
    "trip_distance",
    "trip_duration",
    "pickup_hour",
    "pickup_day",
    "RatecodeID",
    "pickup_location_id",
    "dropoff_location_id",
]
DURATION_FEATURES = ["trip_distance", "pickup_location_id", "dropoff_location_id", "pickup_hour", "weekday"]

# Months of the trip year used for training and for held-out testing.
TRAIN_MONTHS = ("2024-01", "2024-09")
TEST_MONTHS = ("2024-10", "2024-12")


def _month_between(ts: str, bounds: tuple[str, str]) -> F.Column:
    m = F.date_format(ts, "yyyy-MM")
    return (m >= F.lit(bounds[0])) & (m <= F.lit(bounds[1]))


#: Stands for a missing feature value; far below all real ones, so that a split can set those rows apart.
MISSING = -1e9


def _finite(c: str) -> F.Column:
    """The column as a double, with ``MISSING`` for NULL, NaN and infinities."""
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x).otherwise(MISSING)


def holdout_regression(
    gold: DataFrame,
    features: Sequence[str],
    label: str,
    train_months: tuple[str, str] = TRAIN_MONTHS,
    test_months: tuple[str, str] = TEST_MONTHS,
    trees: int = 10,
    max_depth: int = 9,
    seed: int = 7,
) -> DataFrame:
    """Train a forest on pickups in ``train_months`` and report on pickups in ``test_months``:
    train_rows, test_rows, median absolute error, and the same for predicting the training median.

    All trees grow together, so training takes about one pass over the rows for each level. The
    forest learns the inverse hyperbolic sine of the label, which keeps outliers from pulling
    the means and, unlike a logarithm, also takes negative values."""
    data = gold.select(
        *[_finite(c).alias(c) for c in features],
        F.col(label).cast("double").alias("label"),
        F.asinh(F.col(label).cast("double")).alias("compressed"),
        _month_between("pickup_datetime", train_months).alias("_train"),
        _month_between("pickup_datetime", test_months).alias("_test"),
    ).filter(F.col("label").isNotNull() & ~F.isnan("label"))
    train = data.filter("_train")
    test = data.filter("_test")
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            RandomForestRegressor(
                featuresCol="features",
                labelCol="compressed",
                featureSubsetStrategy="all",
                numTrees=trees,
                maxDepth=max_depth,
                maxBins=64,
                seed=seed,
            ),
        ]
    ).fit(train)
    baseline = train.agg(F.percentile_approx("label", 0.5, QUANTILE_ACCURACY)).scalar()
    scored = model.transform(test).withColumn("prediction", F.sinh("prediction"))
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.percentile_approx(F.abs(F.col("prediction") - F.col("label")), 0.5, QUANTILE_ACCURACY).alias(
            "median_abs_error"
        ),
        F.percentile_approx(F.abs(baseline - F.col("label")), 0.5, QUANTILE_ACCURACY).alias(
            "baseline_median_abs_error"
        ),
    ).select(
        F.lit(train.count()).cast("long").alias("train_rows"),
        "test_rows",
        F.col("median_abs_error").cast("double"),
        F.col("baseline_median_abs_error").cast("double"),
    )


def fare_amount_model(gold: DataFrame) -> DataFrame:
    """Held-out accuracy of a fare model from distance, duration, time, rate and zones."""
    return holdout_regression(gold, FARE_FEATURES, "fare_amount")


def trip_duration_model(gold: DataFrame) -> DataFrame:
    """Held-out accuracy of a duration model from distance, zones and time of day."""
    with_weekday = gold.withColumn("weekday", F.dayofweek("pickup_datetime"))
    return holdout_regression(with_weekday, DURATION_FEATURES, "trip_duration", *split_months(gold))


def split_months(gold: DataFrame, busy: float = 0.1) -> tuple[tuple[str, str], tuple[str, str]]:
    """First and last month for training and for testing: the last quarter of the months that
    have at least ``busy`` times the median month's trips, which leaves stray clock values out."""
    counts = gold.groupBy(F.date_format("pickup_datetime", "yyyy-MM").alias("month")).count().collect()
    sizes = sorted(r["count"] for r in counts)
    months = sorted(r.month for r in counts if r["count"] >= busy * sizes[len(sizes) // 2])
    if not months:
        return TRAIN_MONTHS, TEST_MONTHS
    cut = min(max(1, len(months) * 3 // 4), len(months) - 1) if len(months) > 1 else 1
    return (months[0], months[cut - 1]), (months[min(cut, len(months) - 1)], months[-1])


def wall_clock_hours(ts: str) -> F.Column:
    """Whole hours of a wall-clock timestamp since 1970-01-01, whatever the session's time zone."""
    return F.datediff(F.col(ts), F.lit("1970-01-01").cast("date")) * 24 + F.hour(ts)


def _at_hour(hours: F.Column) -> F.Column:
    """The wall-clock timestamp of :func:`wall_clock_hours`."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hours.cast("int"))


def forecast_origin(gold: DataFrame, busy: float = 0.1) -> int:
    """The midnight after the last day with at least ``busy`` times the median day's trips, in
    hours since 1970-01-01. Stray dates hold a few trips each and do not move it."""
    days = gold.groupBy(F.to_date("pickup_datetime").alias("day")).count().filter("day IS NOT NULL")
    least = days.agg(F.percentile_approx("count", 0.5).alias("n")).first().n
    if least is None:
        return 0
    last = days.filter(F.col("count") >= busy * least).agg(F.datediff(F.max("day"), F.lit("1970-01-01").cast("date")).alias("d"))
    return (last.first().d + 1) * 24


def zone_hour_demand_forecast(
    gold: DataFrame, history_weeks: int = 8, horizon_days: int = 14, origin: int | None = None
) -> DataFrame:
    """Forecast pickups per zone and clock hour for the ``horizon_days`` after the
    forecast origin, as the mean count of the same weekday and hour over the last
    ``history_weeks`` weeks (weeks without trips count as zero).

    ``origin`` is in hours since 1970-01-01 (default: :func:`forecast_origin`). Each
    (zone, weekday, hour) mean is expanded to its future hours with ``explode``;
    there is no cross join.
    """
    origin = forecast_origin(gold) if origin is None else origin
    hour = wall_clock_hours("pickup_datetime")
    history = gold.filter((hour >= origin - history_weeks * 168) & (hour < origin))
    slot = F.pmod(hour - origin, F.lit(168)).cast("int")
    profile = history.groupBy("pickup_location_id", slot.alias("slot")).agg(
        (F.count(F.lit(1)) / F.lit(history_weeks)).alias("expected_trips")
    )
    repeats = (horizon_days * 24 + 167) // 168
    offsets = F.array(*[F.lit(k * 168) for k in range(repeats)])
    future = profile.select(
        "pickup_location_id", "expected_trips", F.explode(offsets).alias("k"), "slot"
    ).withColumn("h", F.col("k") + F.col("slot"))
    future = future.filter(F.col("h") < horizon_days * 24).withColumn("forecast_hour", _at_hour(F.col("h") + origin))
    return future.select(
        "pickup_location_id",
        "forecast_hour",
        F.dayofweek("forecast_hour").alias("weekday"),
        F.hour("forecast_hour").alias("hour"),
        F.col("expected_trips").cast("double"),
    )


def zone_hour_profile(gold: DataFrame) -> DataFrame:
    """Per pickup zone: trips and the share of its trips in each hour of day (24 columns)."""
    counts = gold.groupBy("pickup_location_id").pivot("pickup_hour", list(range(24))).agg(F.count(F.lit(1)))
    hours = [F.coalesce(F.col(f"`{h}`"), F.lit(0)) for h in range(24)]
    total = sum(hours[1:], hours[0])
    return counts.select(
        "pickup_location_id",
        total.cast("long").alias("trips"),
        *[(hours[h] / total).alias(f"share_{h:02d}") for h in range(24)],
    )


def zone_demand_clusters(gold: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster pickup zones by their hourly share profile with k-means.

    Returns one row per zone: its cluster, trips, the hour with the largest share
    and that share. Zones in one cluster peak at similar times of day.
    """
    profile = zone_hour_profile(gold)
    share_cols = [f"share_{h:02d}" for h in range(24)]
    n_zones = profile.count()
    vectors = VectorAssembler(inputCols=share_cols, outputCol="features").transform(profile)
    model = KMeans(k=max(1, min(k, n_zones)), seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    clustered = model.transform(vectors)
    peak = F.greatest(*[F.col(c) for c in share_cols])
    peak_hour = F.coalesce(*[F.when(F.col(c) == peak, F.lit(h)) for h, c in enumerate(share_cols)])
    return clustered.select(
        "pickup_location_id",
        F.col("cluster").cast("int"),
        "trips",
        peak_hour.alias("peak_hour"),
        peak.alias("peak_share"),
    )


def forecast_backtest(gold: DataFrame, history_weeks: int = 8, horizon_days: int = 14) -> DataFrame:
    """Held-out accuracy of :func:`zone_hour_demand_forecast`.

    The last ``horizon_days`` before the forecast origin are held out; the forecast
    is made from the ``history_weeks`` before them and compared, per zone and clock
    hour, with the pickups that happened (hours without pickups count as zero). A
    naive forecast, the same hour one week earlier, is scored on the same hours. One
    row: zones, hours, actual trips, and the mean absolute error and root mean
    squared error of both forecasts. The forecast is a mean, so it is judged mainly
    by the squared error; on sparse zone-hours the absolute error favours zeros.
    """
    origin = forecast_origin(gold)
    cut = origin - horizon_days * 24
    hour = wall_clock_hours("pickup_datetime")
    forecast = zone_hour_demand_forecast(gold, history_weeks, horizon_days, cut)

    def trips(first: int, last: int, shift: int, name: str) -> DataFrame:
        kept = gold.filter((hour >= first) & (hour < last))
        return kept.groupBy("pickup_location_id", (hour + shift).alias("h")).agg(F.count(F.lit(1)).cast("double").alias(name))

    actual = trips(cut, origin, 0, "actual")
    week_before = trips(cut - 168, origin - 168, 168, "naive")
    predicted = forecast.select(
        "pickup_location_id", wall_clock_hours("forecast_hour").alias("h"), F.col("expected_trips").alias("predicted")
    )
    scored = (
        predicted.join(actual, ["pickup_location_id", "h"], "full")
        .join(week_before, ["pickup_location_id", "h"], "full")
        .fillna(0.0, ["predicted", "actual", "naive"])
    )
    return scored.agg(
        F.count_distinct("pickup_location_id").alias("zones"),
        F.count(F.lit(1)).alias("zone_hours"),
        F.sum("actual").cast("long").alias("actual_trips"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mean_abs_error"),
        F.avg(F.abs(F.col("naive") - F.col("actual"))).alias("naive_mean_abs_error"),
        F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("actual"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("naive") - F.col("actual"), 2))).alias("naive_rmse"),
    )
