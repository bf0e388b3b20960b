"""Fares that don't fit their trips."""

from __future__ import annotations

from triplake.operators.fares import fare_errors
from triplake.plans import stored_jobs
from triplake.plans.frames import gold_rows


def test_fares_far_from_those_of_like_trips_are_found(spark):
    trips = [(code, distance, fare) for code, fare in ((1, 10.0), (2, 70.0), (None, 12.0)) for distance in (2.0, 2.1, 2.05) for _ in range(5)]
    wrong = [(1, 2.0, 100.0), (2, 2.0, 7.0), (None, 2.1, 1.2)]
    alone = [(4, 30.0, 900.0)]
    wrong += [(1, float("inf"), 500.0)]
    trips += [(1, float("inf"), 10.0)] * 3
    found = fare_errors(spark.createDataFrame(trips + wrong + alone, "RatecodeID int, trip_distance double, fare_amount double"))
    assert {(r.RatecodeID, r.fare_amount, r.expected_fare) for r in found.collect()} == {(1, 100.0, 10.0), (1, 500.0, 10.0), (2, 7.0, 70.0), (None, 1.2, 12.0)}


def test_stored_errors_are_gold_rows(spark, odd):
    found = stored_jobs.fare_errors(spark, odd)
    gold = gold_rows(spark, odd)
    assert found.columns == [*gold.columns, "expected_fare"] and found.select(gold.columns).exceptAll(gold).isEmpty()
