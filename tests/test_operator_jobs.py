"""Every operator job runs on the tables, and its result keeps the operator's promise."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from triplake.plans import operator_jobs
from triplake.sources.tables import read_taxi_zones, read_trip_records

JOBS = sorted(
    name
    for name, fn in vars(operator_jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == operator_jobs.__name__ and not name.startswith("_")
)


@pytest.mark.parametrize("name", JOBS)
def test_operator_job_runs(spark, sf0001, name):
    df = getattr(operator_jobs, name)(spark, sf0001)
    df.collect()


def test_sinks_round_trip(spark, sf0001):
    zones = read_taxi_zones(spark, sf0001)
    assert operator_jobs.replace_table(spark, sf0001).count() == zones.count()
    assert operator_jobs.replace_table(spark, sf0001).count() == zones.count()
    vendor = operator_jobs.csv_sink(spark, sf0001)
    assert dict(vendor.dtypes)["vendor_id"] == "int"
    assert "Creative Mobile Technologies, LLC" in {r["vendor_name"] for r in vendor.collect()}
    scanned = operator_jobs.csv_scan(spark, sf0001)
    assert dict(scanned.dtypes)["LocationID"] == "int"
    assert scanned.exceptAll(zones).count() == 0
    typed = operator_jobs.external_csv_table(spark, sf0001)
    assert typed.exceptAll(zones).count() == 0 and zones.exceptAll(typed).count() == 0


def test_surrogate_keys_are_unique(spark, sf0001):
    row = operator_jobs.surrogate_key(spark, sf0001).first()
    assert row["rows"] == row["distinct_ids"] > 0


def test_drop_index_column_is_harmless_when_absent(spark, sf0001):
    from triplake.operators.cleaning import drop_index_column

    raw = read_trip_records(spark, sf0001)
    once = drop_index_column(raw)
    assert "_c0" not in once.columns
    assert drop_index_column(once).columns == once.columns


def test_decode_flag_is_exact(spark, sf0001):
    decoded = {r["store_and_fwd_flag"]: r["decoded"] for r in operator_jobs.decode_flag(spark, sf0001).collect()}
    for raw, label in decoded.items():
        assert label == {"N": "NO", "Y": "YES"}.get(raw, "Unknown")


def test_top_k_and_sort(spark, sf0001):
    top = operator_jobs.top_k(spark, sf0001).collect()
    assert len(top) == 5
    assert [r["trips"] for r in top] == sorted((r["trips"] for r in top), reverse=True)
    first = operator_jobs.sort_rows(spark, sf0001).select("pickup_datetime").first()[0]
    assert first == operator_jobs.sort_rows(spark, sf0001).agg(F.min("pickup_datetime")).first()[0]


def test_landed_csv_round_trip_with_and_without_index(spark, odd, scratch):
    from triplake.sources.tables import read_trip_csv, read_trip_files

    files = read_trip_files(spark, odd).collect()
    indexed = next(f for f in files if f["has_index"])
    plain = next(f for f in files if not f["has_index"])
    for f in (indexed, plain):
        lines = read_trip_records(spark, odd).filter(F.col("file_id") == f["file_id"])
        cols = [c for c in lines.columns if c != "file_id" and (c != "_c0" or f["has_index"])]
        target = f"{scratch}/{f['file_id']}"
        (
            lines.select(*cols)
            .write.mode("overwrite")
            .option("header", "true")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(target)
        )
        back = read_trip_csv(spark, target, file_id=f["file_id"])
        expected = lines if f["has_index"] else lines.withColumn("_c0", F.lit(None).cast("long"))
        expected = expected.select(*back.columns)
        # NaN equals NaN in Spark's set operations, so the round trip can be exact.
        assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_stored_star_joins_all_broadcast(spark, sf0001):
    import contextlib
    import io

    from triplake.plans import stored_jobs

    stored_jobs.star_schema_build(spark, sf0001)
    from triplake.operators import dimensional
    from triplake.plans import pipeline

    tables = {name: spark.table(f"{stored_jobs.job_database('star_schema_build', sf0001)}.{name}") for name in pipeline.STAR_TABLES}
    rebuilt = dimensional.trip_analytics(
        tables["facts_trip"], tables["dim_date"], tables["dim_location"], tables["dim_vendor"],
        tables["dim_ratecode"], tables["dim_payment"],
    )
    rebuilt.write.format("noop").mode("overwrite").save()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        rebuilt.explain()
    text = buf.getvalue()
    final = text.split("== Initial Plan ==")[0]
    assert final.count("BroadcastHashJoin") == 6
    assert "SortMergeJoin" not in final


def test_fact_is_not_shuffled_to_get_vendor_names(spark, sf0001, capsys):
    """Also where the tables' statistics are too large for Spark to broadcast the dimension by itself."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        operator_jobs.dimension_left_join(spark, sf0001).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
