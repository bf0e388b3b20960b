"""Gold stored by source month, star rebuilds from it, and full refreshes that fail or run again."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from triplake.operators import dimensional
from triplake.plans import pipeline
from triplake.plans.frames import gold_rows, wide_rows
from triplake.plans.pipeline import Lake
from triplake.sources.tables import read_taxi_zones, read_trip_files, read_trip_records


def _same(a, b):
    assert a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _database() -> str:
    return f"gold_store_{uuid.uuid4().hex[:8]}"


def test_dimensions_from_one_scan_equal_single_ones(spark, odd):
    gold, zones = gold_rows(spark, odd), read_taxi_zones(spark, odd)
    built = dimensional.star_dimensions(gold, zones)
    _same(built["dim_payment"], dimensional.dim_payment(gold))
    _same(built["dim_date"], dimensional.dim_date(gold))
    _same(built["dim_location"], dimensional.dim_location(gold, zones))
    _same(built["dim_vendor"], dimensional.dim_vendor(gold))
    _same(built["dim_ratecode"], dimensional.dim_ratecode(gold))


def test_refreshed_month_and_rebuilt_star_equal_a_full_run(spark, odd, scratch):
    trips, files, zones = read_trip_records(spark, odd), read_trip_files(spark, odd), read_taxi_zones(spark, odd)
    lake, database = Lake(scratch), _database()
    month = files.agg(F.min("trip_month")).first()[0]
    missing = files.filter(F.col("trip_month") == month).orderBy("file_id").limit(1).select("file_id")
    wide, counts = pipeline.full_refresh(spark, trips.join(missing, "file_id", "left_anti"), zones, lake, database, files)
    assert wide.count() == counts.counts["gold"] < wide_rows(spark, odd).count()
    pipeline.refresh_month(spark, trips, files, month, lake)
    _same(pipeline.rebuild_star(spark, zones, lake, database).drop("trip_id"), wide_rows(spark, odd).drop("trip_id"))


def test_failing_stage_stops_the_refresh_and_a_rerun_replaces_everything(spark, odd, scratch, monkeypatch):
    trips, zones, lake, database = read_trip_records(spark, odd), read_taxi_zones(spark, odd), Lake(scratch), _database()

    def broken(silver):
        raise ValueError("rule violated")

    with monkeypatch.context() as patch:
        patch.setattr(pipeline, "quality_gate", broken)
        with pytest.raises(ValueError, match="rule violated"):
            pipeline.full_refresh(spark, trips, zones, lake, database)
    assert not spark.catalog.databaseExists(database)
    first, counts = pipeline.full_refresh(spark, trips, zones, lake, database)
    rows = first.count()
    again, counts_again = pipeline.full_refresh(spark, trips, zones, lake, database)
    assert again.count() == rows and counts_again == counts
