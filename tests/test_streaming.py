"""Streaming jobs: results after stops and restarts equal those of one batch run over all deliveries."""

from __future__ import annotations

import os
from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import compare_with_sql, duck
from triplake.operators import dimensional
from triplake.operators.cleaning import silver_keep_condition
from triplake.plans import streaming_jobs
from triplake.plans.frames import gold_rows
from triplake.plans.reference_sql import STREAMING_REFERENCE_SQL
from triplake.schemas import RAW_TRIP_SCHEMA, WIDE_COLUMNS
from triplake.sources.tables import read_taxi_zones, read_trip_files, read_trip_records
from triplake.streaming import deliveries, landing, star


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _log(spark, rows):
    return spark.createDataFrame(rows, landing.ARRIVALS_SCHEMA)


@pytest.mark.parametrize("name", sorted(STREAMING_REFERENCE_SQL))
def test_streaming_job_matches_reference_sql(spark, odd, name):
    compare_with_sql(getattr(streaming_jobs, name)(spark, odd), duck(odd), STREAMING_REFERENCE_SQL[name])


def test_quarantine_holds_the_other_lines(spark, odd, scratch):
    lines = read_trip_records(spark, odd)
    landing.write_deliveries(lines, scratch)
    ids = [r[0] for r in lines.select("file_id").distinct().collect()]
    landing.announce(_log(spark, [(i, None, None, "parquet") for i in ids]), scratch)
    deliveries.clean_deliveries(spark, scratch, f"{scratch}/out", f"{scratch}/checkpoint")
    rejected = deliveries.read_batches(spark, f"{scratch}/out/quarantine")
    assert rejected.count() == lines.filter(~silver_keep_condition(lines)).count()


def test_star_restarted_after_every_delivery(spark, odd, scratch):
    lines, zones = read_trip_records(spark, odd), read_taxi_zones(spark, odd)
    landing.write_deliveries(lines, scratch)
    for r in read_trip_files(spark, odd).orderBy("landed_at", "file_id").limit(4).collect():
        landing.announce(_log(spark, [(r.file_id, r.landed_at, r.trip_month, "parquet")]), scratch)
        star.update_star(spark, scratch, zones, f"{scratch}/star", f"{scratch}/checkpoint")
    others = read_trip_files(spark, odd).orderBy("landed_at", "file_id").offset(4).withColumn("format", F.lit("parquet"))
    landing.announce(others, scratch)
    star.update_star(spark, scratch, zones, f"{scratch}/star", f"{scratch}/checkpoint")
    got = star.read_wide(spark, f"{scratch}/star")
    assert got.columns == WIDE_COLUMNS
    _same(got.drop("trip_id"), dimensional.label_gold(gold_rows(spark, odd), zones).drop("trip_id"))
    assert got.select("trip_id").distinct().count() == got.count()
    for name, key in star.DIMENSION_KEYS.items():
        dim = star.read_star_table(spark, f"{scratch}/star", name)
        assert dim.count() == dim.select(key).distinct().count(), name


def test_trip_ids_stay_unique_beyond_a_thousand_partitions(spark, odd, scratch):
    lines = read_trip_records(spark, odd)
    first, second = [r.file_id for r in read_trip_files(spark, odd).orderBy("landed_at").limit(2).collect()]
    landing.write_deliveries(lines.filter(F.col("file_id") == first).limit(1200).repartition(1100), scratch)
    landing.write_deliveries(lines.filter(F.col("file_id") == second), scratch)
    split = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "1g")  # one partition for each file
    try:
        for file_id in (first, second):
            landing.announce(_log(spark, [(file_id, datetime(2024, 1, 1), "2024-01", "parquet")]), scratch)
            star.update_star(spark, scratch, read_taxi_zones(spark, odd), f"{scratch}/star", f"{scratch}/checkpoint")
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", split)
    facts = star.read_star_table(spark, f"{scratch}/star", "facts_trip")
    assert facts.agg(F.max("trip_id")).first()[0] >= 1024 << 33
    assert facts.select("trip_id").distinct().count() == facts.count()


def test_running_job_takes_late_log_rows_old_files_csv_and_whole_deliveries(spark, odd, scratch):
    lines = read_trip_records(spark, odd)
    a, b, c = [r.file_id for r in read_trip_files(spark, odd).orderBy("file_id").limit(3).collect()]
    landing.write_deliveries(lines.filter(F.col("file_id").isin(a, b)).repartition(5), scratch)
    text = lines.filter(F.col("file_id") == c).drop("file_id", "_c0")
    text = text.select([F.col(n).cast("string").alias(n) for n in text.columns])
    text.write.options(header=True, escape='"').csv(f"{landing.lines_path(scratch)}/file_id={c}")
    landing.announce(_log(spark, [(a, datetime(2024, 1, 5), "2024-01", "parquet")]), scratch)
    for name in os.listdir(landing.arrivals_path(scratch)):  # as after a copy that keeps file times
        os.utime(os.path.join(landing.arrivals_path(scratch), name), (1_000_000_000, 1_000_000_000))
    query = deliveries.ingest_deliveries(spark, scratch, f"{scratch}/bronze", f"{scratch}/checkpoint", interval="1 second")
    try:
        query.processAllAvailable()
        landing.announce(_log(spark, [(b, datetime(2024, 2, 5), "2024-02", "parquet"), (c, None, None, "csv")]), scratch)
        query.processAllAvailable()
    finally:
        query.stop()
    bronze = spark.read.parquet(f"{scratch}/bronze")
    assert bronze.groupBy("file_id").agg(F.countDistinct("batch_id").alias("n")).filter("n > 1").isEmpty()
    found = {r.file_id: (r["count"], r.landed_at) for r in bronze.groupBy("file_id", "landed_at").count().collect()}
    count = {r.file_id: r["count"] for r in lines.groupBy("file_id").count().collect()}
    assert found == {a: (count[a], datetime(2024, 1, 5)), b: (count[b], datetime(2024, 2, 5)), c: (count[c], None)}


def _made_up_lines(spark, sizes):
    """Made-up trip lines, ``sizes`` of them for each delivery, in no order of deliveries and in one piece."""
    ids = [(file_id, n) for file_id, n in sizes.items()]
    rows = spark.createDataFrame(ids, "file_id long, n int").select("file_id", F.explode(F.sequence(F.lit(1), "n")).alias("fare_amount"))
    known = {"file_id": F.col("file_id"), "fare_amount": F.col("fare_amount").cast("double")}
    columns = [known.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in RAW_TRIP_SCHEMA.fields]
    return rows.select(*columns).repartition(1).sortWithinPartitions("fare_amount", "file_id")


@contextmanager
def _small_tasks(spark):
    """Tasks after a shuffle get little data, as if these few lines were many."""
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name, value in sizes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _tasks(rows):
    """Lines per writing task, which Spark's file names begin with."""
    task = F.regexp_extract(F.col("_metadata.file_name"), "^part-([0-9]+)", 1)
    return {r.task: r["count"] for r in rows.groupBy(task.alias("task")).count().collect()}


def test_replayed_lines_are_written_by_tasks_of_limited_size(spark, scratch):
    lines = _made_up_lines(spark, {file_id: 500 for file_id in range(1, 41)})
    lines.write.parquet(f"{scratch}/trip_records.parquet")
    files = lines.select("file_id").distinct().select("file_id", F.lit(datetime(2024, 1, 5)).cast("timestamp_ntz").alias("landed_at"))
    files.write.parquet(f"{scratch}/trip_files.parquet")
    with _small_tasks(spark):
        folder = streaming_jobs.replayed(spark, scratch, "sizes", lambda landing_dir, folder: None)
    stored = spark.read.schema(RAW_TRIP_SCHEMA).parquet(landing.lines_path(f"{folder}/landing"))
    _same(stored.select(*lines.columns), lines)
    assert max(_tasks(stored).values()) <= 5000  # of 20,000 lines that were read in one piece
    assert len(stored.inputFiles()) == 40


def test_large_delivery_is_gathered_in_parts(spark, scratch):
    lines = _made_up_lines(spark, {1: 8000, 2: 300, None: 200})
    lines = lines.unionAll(lines.filter("file_id = 2"))
    gathered = landing.gather_deliveries(lines, part_lines=1000)
    assert gathered.schema == lines.schema
    _same(gathered, lines)
    with _small_tasks(spark):
        landing.write_deliveries(gathered, scratch)
    stored = spark.read.schema(RAW_TRIP_SCHEMA).parquet(landing.lines_path(scratch))
    assert max(_tasks(stored.filter("file_id = 1")).values()) <= 4000
    assert len(_tasks(stored.filter("file_id = 2"))) == 1


def test_hours_become_final_once_and_late_lines_are_left_out(spark, odd, scratch):
    line = read_trip_records(spark, odd).filter(silver_keep_condition(read_trip_records(spark, odd))).limit(1)

    def trip(file_id, pickup):
        return line.withColumns({"file_id": F.lit(file_id).cast("long"), "PULocationID": F.lit(7), "tpep_pickup_datetime": F.lit(pickup).cast("timestamp_ntz")})

    january, march = "2024-01-01 10:30:00", "2024-03-01 10:30:00"
    lines = trip(1, january).unionAll(trip(2, march)).unionAll(trip(2, january)).unionAll(trip(3, january))
    landing.write_deliveries(lines, scratch)
    for file_id, landed in ((1, datetime(2024, 1, 2)), (2, datetime(2024, 3, 2)), (3, None)):
        landing.announce(_log(spark, [(file_id, landed, None, "parquet")]), scratch)
        deliveries.hourly_zone_demand(spark, scratch, f"{scratch}/out", f"{scratch}/checkpoint")
    stored = sorted((r.batch_id, r.window_start.month, r.trips, r.final) for r in spark.read.parquet(f"{scratch}/out").collect())
    # The January hour is open, then final without the line that came too late, then corrected.
    assert stored == [(0, 1, 1, False), (1, 1, 1, True), (1, 3, 1, False), (2, 1, 1, False), (2, 3, 1, False)]
    found = {r.window_start.month: r.trips for r in deliveries.read_hourly_zone_demand(spark, f"{scratch}/out").collect()}
    assert found == {1: 2, 3: 1}
