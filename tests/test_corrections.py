"""Pairs of lines that record one trip, against a comparison of all rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from triplake.operators.corrections import corrected_trips
from triplake.schemas import SILVER_COLUMNS

SCHEMA = (
    "id long, VendorID int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id int, dropoff_location_id int, passenger_count double, "
    "trip_distance double, fare_amount double, total_amount double, payment_type int, RatecodeID double, store_and_fwd_flag string"
)


def test_pairs_match_a_comparison_of_all_rows(spark):
    rng = random.Random(4)
    rows = set()
    for _ in range(400):
        start = datetime(2024, 3, 1) + timedelta(seconds=rng.choice([0, 30, 59, 60, 61, 120, 4000]))
        fare = rng.choice([10.0, 10.5, 14.9, 20.0])
        rows.add((1, start, start + timedelta(seconds=rng.choice([600, 660])), 5, rng.choice([6, 7]), 1.0, rng.choice([2.0, 2.5, 2.6]), fare, fare + rng.choice([2.5, 3.0]), 1, 1.0, "N"))
    rows = [(i, *row) for i, row in enumerate(sorted(rows))]
    place = {c: i + 1 for i, c in enumerate(SILVER_COLUMNS)}

    def changed(a, b):
        return {c for c, i in place.items() if a[i] != b[i]}

    expected = set()
    for a in rows:
        for b in rows[a[0] + 1 :]:
            off = changed(a, b)
            by = {c: abs((b[place[c]] - a[place[c]]).total_seconds()) for c in ("pickup_datetime", "dropoff_datetime")}
            by |= {c: round(b[place[c]] - a[place[c]], 4) for c in ("fare_amount", "total_amount", "trip_distance")}
            if off <= {"pickup_datetime", "dropoff_datetime"} and by["pickup_datetime"] <= 60 and by["dropoff_datetime"] <= 120:
                expected.add((a[0], b[0], "times"))
            if off <= {"fare_amount", "total_amount"} and by["fare_amount"] == by["total_amount"] and abs(by["fare_amount"]) <= 5:
                expected.add((a[0], b[0], "amounts"))
            if off <= {"trip_distance", "dropoff_location_id"} and abs(by["trip_distance"]) <= 0.5:
                expected.add((a[0], b[0], "route"))
    found = corrected_trips(spark.createDataFrame(rows, SCHEMA), "id").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 50


def test_each_kind_of_change_shuffles_the_rows_once(spark, capsys):
    start = datetime(2024, 3, 1)
    rows = [(i, 1, start + timedelta(seconds=i), start + timedelta(seconds=600 + i), 5, 6, 1.0, 2.0, 10.0, 12.5, 1, 1.0, "N") for i in range(20)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = corrected_trips(spark.createDataFrame(rows, SCHEMA), "id")
        assert len(pairs.collect()) == 190
        pairs.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    final = capsys.readouterr().out.partition("Initial Plan")[0]
    assert final.count("ReusedExchange") == 3
