"""Stored pipeline: layers, star schema, catalog, month refresh and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import compare_with_sql, duck
from triplake.operators.cleaning import drop_incomplete, filter_positive, to_silver
from triplake.operators.dimensional import label_gold
from triplake.operators.quality import QualityGateError, enforce_quality
from triplake.operators.cleaning import rename_columns
from triplake.plans import pipeline, stored_jobs
from triplake.plans.frames import gold_rows, silver_rows
from triplake.plans.reference_sql import WITH_CLEAN
from triplake.schemas import BRONZE_COLUMNS, SILVER_COLUMNS, WIDE_COLUMNS
from triplake.sources.tables import read_taxi_zones, read_trip_files, read_trip_records


def _same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_bronze_keeps_every_line_and_rerun_replaces(spark, odd, scratch):
    raw = read_trip_records(spark, odd)
    lake = pipeline.Lake(scratch)
    first = pipeline.bronze_layer(spark, raw, lake)
    assert first.columns == BRONZE_COLUMNS
    _same_multiset(first, raw.drop("_c0"))
    second = pipeline.bronze_layer(spark, raw, lake)
    assert second.count() == raw.count()


def test_silver_matches_reference_and_is_idempotent(spark, odd, scratch):
    lake = pipeline.Lake(scratch)
    silver = pipeline.silver_layer(spark, read_trip_records(spark, odd), lake)
    compare_with_sql(silver, duck(odd), WITH_CLEAN + " SELECT * FROM silver")
    again = drop_incomplete(filter_positive(silver), SILVER_COLUMNS)
    assert again.count() == silver.count()
    assert silver.filter(F.col("passenger_count") <= 0).count() == 0


def test_quarantine_and_silver_partition_all_lines(spark, odd, scratch):
    lake = pipeline.Lake(scratch)
    raw = read_trip_records(spark, odd)
    quarantine = pipeline.quarantine_layer(spark, raw, lake)
    silver = to_silver(raw)
    assert quarantine.count() + silver.count() == raw.count()
    assert quarantine.filter(F.size("reasons") == 0).count() == 0
    reasons = {r[0] for r in quarantine.select(F.explode("reasons")).distinct().collect()}
    assert "missing_pickup_datetime" in reasons and "not_positive_trip_distance" in reasons


def test_quality_gate_passes_on_silver_and_fails_on_raw(spark, odd):
    report = enforce_quality(silver_rows(spark, odd))
    assert {r["violations"] for r in report.collect()} == {0}
    with pytest.raises(QualityGateError, match="not_null_VendorID"):
        enforce_quality(rename_columns(read_trip_records(spark, odd)))


def test_gold_matches_reference(spark, sf001):
    compare_with_sql(gold_rows(spark, sf001), duck(sf001), WITH_CLEAN + " SELECT * FROM gold")


def test_star_schema_build_stores_typed_tables_and_reruns(spark, odd, scratch):
    lake = pipeline.Lake(scratch)
    database = "star_test_db"
    gold = pipeline.gold_layer(spark, silver_rows(spark, odd), lake, database)
    zones = read_taxi_zones(spark, odd)
    wide = pipeline.star_schema(spark, gold, zones, lake, database)
    n_gold = gold.count()
    assert wide.columns == WIDE_COLUMNS
    assert wide.count() == n_gold
    assert wide.select("trip_id").distinct().count() == n_gold
    vendor = spark.table(f"{database}.dim_vendor")
    assert dict(vendor.dtypes)["vendor_id"] == "int"
    assert "Creative Mobile Technologies, LLC" in [r[1] for r in vendor.collect()]
    fact = spark.table(f"{database}.facts_trip")
    assert fact.count() == n_gold
    assert fact.join(spark.table(f"{database}.dim_date"), "date_id", "left_anti").count() == 0
    # The stored wide table equals the one-pass labelling of gold, trip ids aside.
    direct = label_gold(gold, zones).drop("trip_id")
    _same_multiset(wide.drop("trip_id"), direct)
    again = pipeline.star_schema(spark, gold, zones, lake, database)
    assert again.count() == n_gold
    assert spark.table(f"{database}.dim_payment").count() == gold.select("payment_type").distinct().count()


def test_star_schema_rejects_duplicate_lookup_keys(spark, odd, scratch):
    lake = pipeline.Lake(scratch)
    gold = gold_rows(spark, odd)
    zones = read_taxi_zones(spark, odd)
    doubled = zones.unionByName(zones.limit(1))
    with pytest.raises(ValueError, match="duplicate key"):
        pipeline.star_schema(spark, gold, doubled, lake, "star_dup_db")


def test_catalog_listing_lists_seven_tables(spark, sf0001):
    listing = stored_jobs.catalog_listing(spark, sf0001)
    rows = listing.collect()
    assert {r["table_name"] for r in rows} == set(pipeline.STAR_TABLES)
    types = {(r["table_name"], r["column_name"]): r["data_type"] for r in rows}
    assert types[("facts_trip", "trip_id")] == "bigint"
    assert types[("trip_analytics", "trip_distance")] == "double"
    assert types[("dim_date", "week")] == "int"
    assert len(rows) == 2 + 5 + 4 + 2 + 2 + 13 + 16


def test_full_refresh_counts_obey_laws(spark, sf0001):
    counts = {r["stage"]: r["rows"] for r in stored_jobs.stage_row_counts(spark, sf0001).collect()}
    assert list(counts) == ["raw", "silver", "gold", "fact", "wide"]
    assert counts["raw"] >= counts["silver"] == counts["gold"] == counts["fact"] == counts["wide"]
    assert counts["raw"] == read_trip_records(spark, sf0001).count()


def test_month_refresh_is_idempotent_and_covers_full_run(spark, odd, scratch):
    lake = pipeline.Lake(scratch)
    trips, files = read_trip_records(spark, odd), read_trip_files(spark, odd)
    months = sorted(r[0] for r in files.select("trip_month").distinct().collect())
    for m in months:
        pipeline.refresh_month(spark, trips, files, m, lake)
    stored = pipeline.read_gold_by_source(spark, lake)
    once = stored.filter(F.col("source_month") == months[0]).count()
    pipeline.refresh_month(spark, trips, files, months[0], lake)
    stored = pipeline.read_gold_by_source(spark, lake)
    assert stored.filter(F.col("source_month") == months[0]).count() == once
    # Every month refreshed equals one full run over lines that have a delivery row.
    with_delivery = trips.join(files.select("file_id"), "file_id", "left_semi")
    from triplake.operators.enrich import to_gold

    _same_multiset(stored.drop("source_month"), to_gold(to_silver(with_delivery)))
