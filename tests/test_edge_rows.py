"""Unit tests on fourteen hand-built trip lines covering the edge cases: a trip
crossing the year, sub-minute and negative durations, half a passenger, unmapped
codes, an orphan zone, a duplicate line, zero measures, NULLs, NaN and a refund.
All rows and zones are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from triplake.operators import dimensional, quality, reports
from triplake.operators.cleaning import filter_anomalies, filter_positive, rename_columns, to_silver
from triplake.operators.enrich import to_gold
from triplake.schemas import RAW_TRIP_SCHEMA

T = dt.datetime
NAN = float("nan")

# (VendorID, pickup, dropoff, PU, DO, passengers, distance, fare, total, payment, rate, flag)
LINES = [
    (1, T(2018, 12, 31, 23, 50), T(2019, 1, 1, 0, 10, 30), 1, 2, 1.0, 2.0, 10.0, 950.0, 1, 1.0, "N"),
    (2, T(2019, 1, 1, 8, 0), T(2019, 1, 1, 8, 0, 59), 2, 4, 2.0, 0.5, 5.0, 12000.0, 2, 2.0, "Y"),
    (4, T(2019, 1, 1, 9, 0, 30), T(2019, 1, 1, 9, 0), 3, 1, 0.5, 4.0, 12.0, 8000.0, 3, 99.0, "y"),
    (7, T(2020, 1, 5, 10, 0), T(2020, 1, 5, 10, 30), 999, 5, 3.0, 10.0, 30.0, 35.0, 5, 7.0, "N"),
    (1, T(2018, 12, 31, 23, 50), T(2019, 1, 1, 0, 10, 30), 1, 2, 1.0, 2.0, 10.0, 950.0, 1, 1.0, "N"),
    (1, T(2019, 1, 2, 12, 0), T(2019, 1, 2, 12, 10), 6, 1, 1.0, 0.0, 5.0, 6.0, 1, 1.0, "N"),
    (1, T(2019, 1, 2, 12, 0), T(2019, 1, 2, 12, 10), 1, 1, 1.0, 1.0, 0.0, 6.0, 1, 1.0, "N"),
    (1, T(2019, 1, 2, 12, 0), T(2019, 1, 2, 12, 10), 1, 1, 1.0, 1.0, 5.0, 0.0, 1, 1.0, "N"),
    (1, T(2019, 1, 2, 12, 0), T(2019, 1, 2, 12, 10), 1, 1, 0.0, 1.0, 5.0, 6.0, 1, 1.0, "N"),
    (None, T(2019, 1, 2, 12, 0), T(2019, 1, 2, 12, 10), 1, 1, 1.0, 1.0, 5.0, 6.0, 1, 1.0, "N"),
    (1, None, T(2019, 1, 2, 12, 10), 1, 1, 1.0, 1.0, 5.0, 6.0, 1, 1.0, "N"),
    (1, T(2019, 1, 2, 12, 0), T(2019, 1, 2, 12, 10), 1, 1, 1.0, 1.0, 5.0, 6.0, 1, 1.0, None),
    (1, T(2019, 1, 2, 12, 0), T(2019, 1, 2, 12, 10), 1, 1, 1.0, NAN, 5.0, 6.0, 1, 1.0, "N"),
    (1, T(2019, 1, 2, 12, 0), T(2019, 1, 2, 12, 10), 1, 1, 1.0, -1.0, -5.0, -6.0, 1, 1.0, "N"),
]

ZONES = [
    (1, "North", "Harbor", "Core"),
    (2, "North", "Market", "Core"),
    (3, "South", "Market", "Outer"),
    (4, "South", "Airfield", "Airports"),
    (5, "N/A", "N/A", "N/A"),
    (6, "South", "Quarry", "Outer"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = []
    for i, (v, pu, do, pul, dol, pax, dist, fare, total, pay, rate, flag) in enumerate(LINES):
        rows.append((1, i, v, pu, do, pax, dist, rate, flag, pul, dol, pay, fare, 0.0, 0.5, 0.0, 0.0, 0.3, total, 2.5))
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame(ZONES, "LocationID int, Borough string, Zone string, service_zone string")


@pytest.fixture(scope="module")
def gold(raw):
    return to_gold(to_silver(raw))


@pytest.fixture(scope="module")
def wide(gold, zones):
    return dimensional.label_gold(gold, zones)


def test_cleaning_counts(raw):
    renamed = rename_columns(raw)
    assert raw.count() == 14
    assert filter_positive(renamed).count() == 9
    assert to_silver(raw).count() == 5
    assert sorted(r["_c0"] for r in raw.join(to_silver(raw).select(F.col("VendorID")), "VendorID", "left_semi").select("_c0").collect())


def test_quality_rules(raw):
    report = {r["rule"]: r["violations"] for r in quality.quality_report(rename_columns(raw)).collect()}
    assert report == {
        "not_null_VendorID": 1,
        "not_null_pickup_datetime": 1,
        "non_negative_trip_distance": 1,
        "non_negative_fare_amount": 1,
        "positive_passenger_count": 1,
    }
    assert {r["violations"] for r in quality.quality_report(to_silver(raw)).collect()} == {0}


def test_anomalies_and_nonpositive(raw):
    assert filter_anomalies(raw).count() == 1
    assert raw.filter(F.col("trip_distance") <= 0).count() == 2


def test_gold_values(gold):
    rows = gold.orderBy("pickup_datetime", "VendorID").collect()
    by_pickup = {(r["pickup_datetime"], r["VendorID"]): r for r in rows}
    first = by_pickup[(T(2018, 12, 31, 23, 50), 1)]
    assert first["trip_duration"] == 20 and first["store_and_fwd_flag"] == "NO"
    assert by_pickup[(T(2019, 1, 1, 8, 0), 2)]["trip_duration"] == 0
    half = by_pickup[(T(2019, 1, 1, 9, 0, 30), 4)]
    assert half["trip_duration"] == -1 and half["passenger_count"] == 0 and half["store_and_fwd_flag"] == "Unknown"
    assert half["RatecodeID"] == 99
    assert by_pickup[(T(2020, 1, 5, 10, 0), 7)]["trip_duration"] == 30
    assert sorted(r["passenger_count"] for r in rows) == [0, 1, 1, 2, 3]
    assert sorted(r["store_and_fwd_flag"] for r in rows) == ["NO", "NO", "NO", "Unknown", "YES"]


def test_dimensions(gold, zones):
    dates = {(r["date_id"], r["week"]) for r in dimensional.dim_date(gold).collect()}
    assert dates == {(20181231, 2), (20190101, 3), (20200105, 1)}
    assert sorted(r[0] for r in dimensional.dim_location(gold, zones).collect()) == [1, 2, 3, 4, 5]
    assert [tuple(r) for r in dimensional.dim_vendor(gold).collect()] == [
        (1, "Creative Mobile Technologies, LLC"),
        (2, "VeriFone Inc"),
        (4, "MTData"),
        (7, "Unknown"),
    ]
    assert [tuple(r) for r in dimensional.dim_ratecode(gold).collect()] == [
        (1, "Standard rate"),
        (2, "JFK Airport"),
        (7, "Unknown"),
        (99, "Unknown"),
    ]


def test_reports(wide):
    assert [tuple(r) for r in reports.revenue_by_month(wide).collect()] == [(1, "20,035.00"), (12, "1,900.00")]
    assert {tuple(r) for r in reports.top_pickup_zones(wide).collect()} == {("Harbor", 2), ("Market", 2), (None, 0)}
    assert [tuple(r) for r in reports.top_pickup_zones(wide).collect()][-1] == (None, 0)
    assert [tuple(r) for r in reports.revenue_by_payment(wide).collect()] == [
        ("Credit Card", "12,000.00"),
        ("Dispute", "8,000.00"),
        ("Cash", "1,900.00"),
        ("Other", "35.00"),
    ]
    assert reports.avg_trip_distance(wide).first()[0] == 3.7
    assert reports.avg_trip_duration(wide).first()[0] == "13.8 MINS"
    assert reports.avg_passenger_count(wide).first()[0] == 1.75
    assert reports.avg_fare_per_distance(wide).first()[0] == 5.2
    assert [tuple(r) for r in reports.revenue_by_borough_pair(wide).collect()] == [
        ("North", "South", "12,000.00"),
        ("South", "North", "8,000.00"),
        ("North", "North", "1,900.00"),
        (None, "N/A", "35.00"),
    ]
    assert [tuple(r) for r in reports.fare_per_distance_by_zone(wide).collect()] == [
        ("Harbor", 5.0),
        ("Market", 3.78),
        (None, 3.0),
    ]


def test_report_suite_stacks_every_report(wide):
    suite = {(r["report"], r["label"]): r["value"] for r in reports.report_suite(wide).collect()}
    assert suite[("revenue_by_month", "1")] == "20,035.00"
    assert suite[("top_pickup_zones", "NULL")] == "0"
    assert suite[("revenue_by_borough_pair", "North -> South")] == "12,000.00"
    assert suite[("revenue_by_borough_pair", "NULL -> N/A")] == "35.00"
    assert suite[("avg_trip_duration", "")] == "13.8 MINS"
    assert suite[("avg_fare_per_distance", "")] == "5.2"
    assert suite[("fare_per_distance_by_zone", "Market")] == "3.78"
    for name, report in reports.REPORTS.items():
        single = report.run(wide)
        assert single.count() == sum(1 for (n, _) in suite if n == name), name


def test_empty_input_gives_null_one_row_reports(wide):
    empty = wide.limit(0)
    assert reports.avg_trip_distance(empty).collect()[0][0] is None
    assert reports.avg_trip_duration(empty).collect()[0][0] is None
    suite = reports.report_suite(empty).collect()
    assert {r["report"] for r in suite} == {
        "avg_trip_distance", "avg_trip_duration", "avg_passenger_count", "avg_fare_per_distance"
    }
    assert all(r["value"] is None for r in suite)


def test_duplicate_lines_with_signed_zero_and_nan(spark):
    from triplake.operators.analytics import duplicate_line_report

    # Made-up lines: -0.0 equals 0.0 and NaN equals NaN when grouping.
    df = spark.createDataFrame(
        [(1, 0.0, NAN, "N"), (1, -0.0, NAN, "N"), (1, 0.0, NAN, "N"), (2, 1.0, None, None), (2, 1.0, None, None), (3, 1.0, 1.0, "Y")],
        "file_id bigint, a double, b double, flag string",
    )
    got = sorted((r["file_id"], r["copies"]) for r in duplicate_line_report(df).collect())
    want = sorted(
        (r["file_id"], r["copies"])
        for r in df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).filter("copies >= 2").collect()
    )
    assert got == want == [(1, 3), (2, 2)]
