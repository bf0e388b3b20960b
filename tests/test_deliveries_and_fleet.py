"""Jobs over deliveries and running trips against plain versions, and CSV files with mixed headers."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from triplake.operators import analytics, fleet, graph, models, profiling
from triplake.plans import queries
from triplake.schemas import RAW_TRIP_SCHEMA
from triplake.sources.tables import read_trip_csv, read_trip_records
from triplake.streaming import deliveries


def test_csv_files_with_and_without_index_load_in_one_call(spark, sf0001, scratch):
    lines = read_trip_records(spark, sf0001).limit(200).cache()
    named = [c for c in lines.columns if c not in ("file_id", "_c0")]
    text = lines.select([lines[c].cast("string").alias(c) for c in named])
    indexed = text.selectExpr("'7' AS ` `", *[f"`{c}`" for c in reversed(named)])
    for name, rows in (("plain", text), ("indexed", indexed)):
        writer = rows.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        writer.csv(f"{scratch}/{name}")
    found = read_trip_csv(spark, f"{scratch}/*/*.csv", file_id=5)
    assert found.columns == RAW_TRIP_SCHEMA.names and found.filter("file_id = 5").count() == 400
    expected = lines.select(named)
    assert found.select(named).exceptAll(expected.unionAll(expected)).isEmpty()


def test_peak_of_running_trips(spark):
    day = datetime(2024, 3, 1)
    trips = [(day + timedelta(minutes=a), day + timedelta(minutes=b)) for a, b in ((0, 30), (10, 20), (20, 25), (1430, 1500), (1435, 6000), (50, 50), (60, 40), (1440, 1441))]
    found = analytics.peak_active_trips(spark.createDataFrame(trips, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"))
    best = {}
    for date in {(day + timedelta(days=d)) for d in range(6)}:
        instants = sorted({date} | {t for pair in trips for t in pair if date <= t < date + timedelta(days=1)})
        counts = [(sum(a <= t < b for a, b in trips), t) for t in instants]
        n = max(c for c, _ in counts)
        if n:
            best[date.date()] = (n, min(t for c, t in counts if c == n))
    assert {r.active_date: (r.peak_trips, r.peak_at) for r in found.collect()} == best


@pytest.mark.parametrize("pairs", [3, 40, 300])
def test_shared_rides_across_midnight_and_with_repeated_rows(spark, pairs):
    rng, rows = random.Random(pairs), []
    for _ in range(500):
        start = datetime(2024, 3, 1) + timedelta(minutes=10 * rng.randrange(8 * 144))
        end = start + timedelta(minutes=10 * rng.choice([-1, 0, 1, 1, 2, 3, 30, 200, 500]))
        rows.append((rng.randrange(pairs), 1, start, end, rng.choice([1.0, 2.0])))
    rows += rows[:50] + [(None, 1, datetime(2024, 3, 1), datetime(2024, 3, 2), 1.0), (1, 1, None, datetime(2024, 3, 2), 1.0)]
    kept = defaultdict(list)
    for row in set(rows):
        if None not in row and row[3] > row[2]:
            kept[row[:2]].append(row)
    met = {pair: [sum(a is not b and a[2] < b[3] and b[2] < a[3] for b in trips) for a in trips] for pair, trips in kept.items()}
    schema = "pickup_location_id int, dropoff_location_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, fare_amount double"
    found = fleet.shared_ride_potential(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, found.collect())) == sorted((*pair, len(m), sum(n > 0 for n in m), sum(m) // 2) for pair, m in met.items())
    assert fleet.shared_ride_potential(spark.createDataFrame([], schema)).isEmpty()


def test_forecast_does_not_depend_on_the_time_zone(spark, sf0001):
    found = []
    for zone in ("America/New_York", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found.append(sorted(queries.zone_hour_demand_forecast(spark, sf0001).collect()))
    assert found[0] == found[1] and found[0][0].forecast_hour >= datetime(2025, 1, 1)


def test_stray_dates_do_not_move_the_forecast(spark):
    days = [(datetime(2024, 5, 1) + timedelta(days=i % 30), ) for i in range(900)] + [(datetime(2038, 1, 1),)]
    origin = models.forecast_origin(spark.createDataFrame(days, "pickup_datetime timestamp_ntz"))
    assert datetime(1970, 1, 1) + timedelta(hours=origin) == datetime(2024, 5, 31)


def test_unconverged_rank_raises(spark):
    trips = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (1, 3)], "pickup_location_id int, dropoff_location_id int")
    with pytest.raises(RuntimeError, match="did not converge"):
        graph.zone_flow_rank(trips, max_iterations=2)


def test_only_a_missing_table_counts_as_none_yet(spark, scratch):
    assert deliveries.earlier_batches(spark, f"{scratch}/missing", 1) is None
    spark.range(3).write.parquet(f"{scratch}/table")
    with pytest.raises(Exception, match="batch_id"):
        deliveries.earlier_batches(spark, f"{scratch}/table", 1)


def test_column_summary_and_preview(spark, sf0001):
    lines = read_trip_records(spark, sf0001)
    fares = lines.filter("fare_amount IS NOT NULL").select("fare_amount").toPandas().fare_amount
    found = next(tuple(r) for r in profiling.describe_columns(lines).collect() if r[0] == "fare_amount")
    assert found[1:] == pytest.approx((len(fares), fares.mean(), fares.std(), fares.min(), fares.max()))
    preview = profiling.preview_rows(lines)
    assert 0 < preview.count() <= 100 and preview.exceptAll(lines.select(preview.columns)).isEmpty()
