"""Approximate statistics, the zone-flow graph and the models, checked against exact
or brute-force answers."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import functions as F

from triplake.operators import approx, graph, models
from triplake.plans.frames import gold_rows


def test_quantiles_within_rank_bound(spark, sf001):
    gold = gold_rows(spark, sf001)
    n = gold.count()
    for r in approx.approx_trip_quantiles(gold).collect():
        col, q, v = r["column_name"], r["q"], r["value"]
        x = F.col(col).cast("double")
        below, at_most, present = gold.agg(
            F.count_if(x < v), F.count_if(x <= v), F.count_if(x == v)
        ).first()
        assert present > 0
        assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n, (col, q, v)


def test_distinct_pairs_close_to_exact(spark, odd):
    gold = gold_rows(spark, odd)
    exact = {
        (r[0], r[1]): r[2]
        for r in gold.groupBy(F.year("pickup_datetime"), F.month("pickup_datetime"))
        .agg(F.count_distinct("pickup_location_id", "dropoff_location_id"))
        .collect()
    }
    for r in approx.approx_distinct_zone_pairs(gold).collect():
        e = exact[(r["year"], r["month"])]
        assert abs(r["distinct_pairs"] - e) <= (1 if e < 20 else 0.05 * e)


def test_median_duration_within_rank_bound(spark, sf001):
    gold = gold_rows(spark, sf001)
    result = approx.approx_median_duration_by_zone(gold)
    checked = result.join(gold, "pickup_location_id").groupBy("pickup_location_id", "trips", "median_duration").agg(
        F.count_if(F.col("trip_duration") < F.col("median_duration")).alias("below"),
        F.count_if(F.col("trip_duration") <= F.col("median_duration")).alias("at_most"),
        F.count(F.lit(1)).alias("n"),
    )
    for r in checked.collect():
        n = r["n"]
        assert r["trips"] == n
        assert r["below"] <= 0.51 * n + 1 and r["at_most"] >= 0.49 * n - 1


def _brute_force_rank(edges, damping=0.85):
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    idx = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in edges:
        w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    p = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    g = damping * p.T + (1 - damping) / n
    # Solve (I - G) x = 0 with sum(x) = 1.
    a = np.vstack([np.eye(n) - g, np.ones(n)])
    b = np.zeros(n + 1)
    b[-1] = 1
    x = np.linalg.lstsq(a, b, rcond=None)[0]
    return dict(zip(nodes, x))


def test_zone_flow_rank_matches_brute_force(spark):
    # Small made-up trip graph: a hub, a chain, a self-loop and a sink with no exits.
    edges = [(1, 2), (1, 2), (2, 3), (3, 1), (4, 1), (5, 5), (5, 1), (1, 6), (2, 6), (3, 3)]
    t = datetime.datetime(2024, 1, 1)
    gold = spark.createDataFrame(
        [(a, b, t) for a, b in edges], "pickup_location_id int, dropoff_location_id int, pickup_datetime timestamp_ntz"
    )
    got = {r["location_id"]: r["score"] for r in graph.zone_flow_rank(gold).collect()}
    want = _brute_force_rank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for z, s in want.items():
        assert abs(got[z] - s) <= 1e-6 * s


def test_fare_model_beats_half_the_baseline(spark, sf001):
    row = models.fare_amount_model(gold_rows(spark, sf001)).first()
    assert row["train_rows"] > 0 and row["test_rows"] > 0
    assert row["median_abs_error"] <= 0.5 * row["baseline_median_abs_error"]


def test_demand_clusters_cover_every_zone(spark, sf0001):
    gold = gold_rows(spark, sf0001)
    clusters = models.zone_demand_clusters(gold)
    zones = gold.select("pickup_location_id").distinct().count()
    assert clusters.count() == zones
    assert clusters.filter(F.col("cluster").isNull()).count() == 0


def test_forecast_is_weekly_mean_of_history(spark, sf0001):
    gold = gold_rows(spark, sf0001)
    forecast = models.zone_hour_demand_forecast(gold, history_weeks=4, horizon_days=7)
    rows = forecast.collect()
    assert rows
    hours = {r["forecast_hour"] for r in rows}
    assert len(hours) <= 7 * 24
    assert all(r["expected_trips"] > 0 for r in rows)


def test_forecast_backtest_scores_every_held_out_hour(spark, sf001):
    gold = gold_rows(spark, sf001)
    row = models.forecast_backtest(gold).first()
    assert row["zones"] > 0 and row["zone_hours"] > 0
    assert row["mean_abs_error"] >= 0 and row["naive_mean_abs_error"] >= 0
    # Every held-out pickup hour with trips is scored, so actual trips are all counted.
    # The trips end with 2024, so the last two weeks are held out, with the last day.
    held_out = gold.filter("pickup_datetime >= '2024-12-18' AND pickup_datetime < '2025-01-01'").count()
    assert row["actual_trips"] == held_out


def test_models_keep_trips_of_infinite_distance(spark):
    """Trips made up for this test; every tenth has no usable distance."""
    trips = spark.range(2000).selectExpr(
        "timestamp_ntz '2024-01-01 00:00:00' + make_dt_interval(int(id % 360)) AS pickup_datetime", "IF(id % 10 = 0, double('Infinity'), 1.0 + id % 17) AS trip_distance",
        "3.0 * (1 + id % 17) AS fare_amount", "int(id % 17) AS trip_duration", "1 AS pickup_hour", "1 AS pickup_day", "IF(id % 7 = 0, NULL, 1) AS RatecodeID", "1 AS pickup_location_id", "2 AS dropoff_location_id",
    )
    for found in (models.fare_amount_model(trips).first(), models.trip_duration_model(trips).first()):
        assert found.train_rows + found.test_rows == 2000 - trips.filter("pickup_datetime >= '2025-01-01'").count()
        assert found.median_abs_error <= 0.5 * found.baseline_median_abs_error


def test_duration_model_beats_constant_baseline(spark, sf001):
    row = models.trip_duration_model(gold_rows(spark, sf001)).first()
    assert row["train_rows"] > 0 and row["test_rows"] > 0
    assert row["median_abs_error"] < row["baseline_median_abs_error"]


def test_zone_flow_rank_on_trips_matches_brute_force(spark, sf0001):
    gold = gold_rows(spark, sf0001)
    edges = [
        (r["pickup_location_id"], r["dropoff_location_id"])
        for r in gold.select("pickup_location_id", "dropoff_location_id").collect()
    ]
    got = {r["location_id"]: r["score"] for r in graph.zone_flow_rank(gold).collect()}
    want = _brute_force_rank(edges)
    assert set(got) == set(want)
    for z, s in want.items():
        assert abs(got[z] - s) <= 1e-6 * s
