"""Streaming jobs over a folder of raw tables, each taking ``(spark, data_dir)``.

The stored trip lines are replayed as deliveries: all are written to a new landing folder in
one job and announced in landing order, first the older half, then the rest. The job runs
after each announcement and resumes from its checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.session import lake_root
from triplake.sources.tables import read_file_uploads, read_taxi_zones, read_trip_files, read_trip_records
from triplake.streaming import deliveries, landing, reports, silence, star


def replayed(spark: SparkSession, data_dir: str, job: str, run: Callable[[str, str], object]) -> str:
    """Replay all deliveries through ``run(landing_dir, folder)``; returns the run's folder."""
    folder = f"{lake_root(spark)}/stream-runs/{job}/{uuid.uuid4().hex}"
    landing_dir = f"{folder}/landing"
    lines = read_trip_records(spark, data_dir)
    landing.write_deliveries(landing.gather_deliveries(lines), landing_dir)
    arrivals = lines.select("file_id").distinct().join(read_trip_files(spark, data_dir), "file_id", "left")
    arrivals = arrivals.withColumn("format", F.lit("parquet"))
    middle = arrivals.agg(F.percentile_approx("landed_at", 0.5).cast("string")).first()[0]
    older = F.coalesce(F.col("landed_at") <= F.lit(middle).cast("timestamp_ntz"), F.lit(False))  # lines without a log row come last
    for part in (arrivals.filter(older), arrivals.filter(~older)):
        landing.announce(part, landing_dir)
        run(landing_dir, folder)
    return folder


def incremental_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze lines with their landing time, ingested delivery by delivery."""
    folder = replayed(
        spark, data_dir, "ingest", lambda landed, f: deliveries.ingest_deliveries(spark, landed, f"{f}/bronze", f"{f}/checkpoint")
    )
    return deliveries.read_batches(spark, f"{folder}/bronze")


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows cleaned delivery by delivery, beside a quarantine of rejected lines."""
    folder = replayed(
        spark, data_dir, "silver", lambda landed, f: deliveries.clean_deliveries(spark, landed, f"{f}/out", f"{f}/checkpoint")
    )
    return deliveries.read_batches(spark, f"{folder}/out/silver")


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup date, kept up to date as deliveries land."""
    folder = replayed(
        spark, data_dir, "daily", lambda landed, f: deliveries.daily_revenue(spark, landed, f"{f}/out", f"{f}/checkpoint")
    )
    return deliveries.read_daily_revenue(spark, f"{folder}/out")


def stream_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup hour and zone without lines that landed too late for their hour."""
    folder = replayed(
        spark, data_dir, "hourly", lambda landed, f: deliveries.hourly_zone_demand(spark, landed, f"{f}/out", f"{f}/checkpoint")
    )
    return deliveries.read_hourly_zone_demand(spark, f"{folder}/out")


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, rejected lines and lines outside the claimed month of each delivery."""
    folder = replayed(
        spark, data_dir, "monitor", lambda landed, f: deliveries.delivery_monitor(spark, landed, f"{f}/out", f"{f}/checkpoint")
    )
    return deliveries.read_batches(spark, f"{folder}/out")


def incremental_star_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table over a star schema maintained delivery by delivery."""
    zones = read_taxi_zones(spark, data_dir)
    folder = replayed(
        spark, data_dir, "star", lambda landed, f: star.update_star(spark, landed, zones, f"{f}/star", f"{f}/checkpoint")
    )
    return star.read_wide(spark, f"{folder}/star")


def reports_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten reports, kept up to date delivery by delivery, with one copy of each delivered file."""
    zones = read_taxi_zones(spark, data_dir)
    folder = replayed(
        spark, data_dir, "reports",
        lambda landed, f: reports.update_reports(spark, landed, lambda: read_trip_files(spark, data_dir), zones, f"{f}/out", f"{f}/checkpoint"),
    )
    return reports.read_reports(spark, f"{folder}/out")


def stream_sender_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of more than 30 days of each sender, noticed as others deliver. The log of delivered files is announced
    a half-year at a time, and the job resumes after each."""
    folder = f"{lake_root(spark)}/stream-runs/silence/{uuid.uuid4().hex}"
    files = read_trip_files(spark, data_dir).withColumn("format", F.lit("parquet"))
    half = F.floor((F.year("landed_at") * 12 + F.month("landed_at") - 1) / 6)
    for row in files.select(half.alias("half")).distinct().sort("half").collect():
        landing.announce(files.filter(half == row.half), folder)
        silence.watch_senders(spark, folder, read_file_uploads(spark, data_dir), f"{folder}/alerts", f"{folder}/checkpoint")
    return silence.read_silences(spark, f"{folder}/alerts")
