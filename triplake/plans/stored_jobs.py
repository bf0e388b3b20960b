"""Jobs that store layers or register tables, each taking ``(spark, data_dir)``.

Each job writes under its own folder of the lake (see
:func:`triplake.session.job_lake_dir`), replaces what an earlier run stored, and
returns the stored rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.operators import audits, corrections, deliveries, fares, history, ranges
from triplake.operators.cleaning import silver_with_file
from triplake.operators.dimensional import label_gold
from triplake.operators.enrich import to_gold
from triplake.operators.reports import report_suite
from triplake.plans import pipeline
from triplake.plans.frames import gold_rows, silver_rows
from triplake.schemas import SILVER_COLUMNS, WIDE_COLUMNS
from triplake.session import job_database, job_lake_dir
from triplake.sources import storage
from triplake.sources.tables import read_taxi_zones, read_trip_files, read_trip_records


def _lake(spark: SparkSession, job: str, data_dir: str) -> pipeline.Lake:
    return pipeline.Lake(job_lake_dir(spark, job, data_dir))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw trip lines as the bronze layer (all columns but the index)."""
    return pipeline.bronze_layer(spark, read_trip_records(spark, data_dir), _lake(spark, "bronze_ingest", data_dir))


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw lines into the stored silver layer, logging counts before and after."""
    return pipeline.silver_layer(spark, read_trip_records(spark, data_dir), _lake(spark, "silver_clean", data_dir))


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw lines cleaning rejects, with every reason, beside silver."""
    return pipeline.quarantine_layer(
        spark, read_trip_records(spark, data_dir), _lake(spark, "silver_clean", data_dir)
    )


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce the five quality rules on silver rows; fails on any violation."""
    return pipeline.quality_gate(silver_rows(spark, data_dir))


def gold_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich silver into the stored gold layer, registered as a catalog table."""
    lake = _lake(spark, "gold_enrich", data_dir)
    return pipeline.gold_layer(spark, silver_rows(spark, data_dir), lake, job_database("gold_enrich", data_dir))


def _star(spark: SparkSession, job: str, data_dir: str) -> tuple[DataFrame, str]:
    lake = _lake(spark, job, data_dir)
    database = job_database(job, data_dir)
    gold = pipeline.gold_layer(spark, silver_rows(spark, data_dir), lake, database)
    wide = pipeline.star_schema(spark, gold, read_taxi_zones(spark, data_dir), lake, database)
    return wide, database


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and register the star schema; return the stored wide table."""
    return _star(spark, "star_schema_build", data_dir)[0]


def stored_wide_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten reports from the wide table that the last star build stored and registered. Reads no
    earlier layer, and fails when the table is missing."""
    return report_suite(spark.table(f"{job_database('star_schema_build', data_dir)}.trip_analytics"))


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and declared types of the seven star tables after a star build."""
    _, database = _star(spark, "catalog_listing", data_dir)
    return storage.catalog_listing(spark, database, pipeline.STAR_TABLES)


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh from raw lines to the star schema; returns the wide table."""
    wide, _ = pipeline.full_refresh(
        spark,
        read_trip_records(spark, data_dir),
        read_taxi_zones(spark, data_dir),
        _lake(spark, "full_refresh_run", data_dir),
        job_database("full_refresh_run", data_dir),
    )
    return wide


STAGE_SCHEMA = T.StructType([T.StructField("stage", T.StringType(), False), T.StructField("rows", T.LongType(), False)])


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per stage of a full refresh (raw, silver, gold, fact, wide)."""
    _, counts = pipeline.full_refresh(
        spark,
        read_trip_records(spark, data_dir),
        read_taxi_zones(spark, data_dir),
        _lake(spark, "stage_row_counts", data_dir),
        job_database("stage_row_counts", data_dir),
    )
    return spark.createDataFrame(list(counts.counts.items()), STAGE_SCHEMA)


def dedup_redelivered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze lines with re-delivered copies removed, stored as their own table."""
    lake = _lake(spark, "dedup_redelivered_trips", data_dir)
    out = deliveries.dedup_redelivered_trips(read_trip_records(spark, data_dir), read_trip_files(spark, data_dir))
    storage.parquet_sink(out, lake.path("bronze_dedup"))
    return spark.read.parquet(lake.path("bronze_dedup"))


# Month rebuilt by the month-refresh job when run by name.
DEFAULT_REFRESH_MONTH = "2024-03"


def month_partition_refresh(spark: SparkSession, data_dir: str, month: str = DEFAULT_REFRESH_MONTH) -> DataFrame:
    """Rebuild stored gold for one trip month; other months stay untouched."""
    return pipeline.refresh_month(
        spark,
        read_trip_records(spark, data_dir),
        read_trip_files(spark, data_dir),
        month,
        _lake(spark, "month_partition_refresh", data_dir),
    )


def redelivery_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup month before and after each delivered file counts once."""
    lake, trips, files = _lake(spark, "redelivery_restatement", data_dir), read_trip_records(spark, data_dir), read_trip_files(spark, data_dir)
    pipeline.gold_by_source_layer(spark, trips, files, lake)
    database = job_database("redelivery_restatement", data_dir)
    return pipeline.restate_redeliveries(spark, trips, files, read_taxi_zones(spark, data_dir), lake, database)


def fare_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the gold rows whose fare doesn't fit the trip, with the expected fare, as a table."""
    lake, database = _lake(spark, "fare_errors", data_dir), job_database("fare_errors", data_dir)
    storage.parquet_sink(fares.fare_errors(gold_rows(spark, data_dir)), lake.path("fare_errors"))
    return storage.external_parquet_table(spark, database, "fare_errors", lake.path("fare_errors"))


def total_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor, lines whose total is, or isn't, the sum of its amounts; those that don't add up are stored."""
    lake = _lake(spark, "total_amount_audit", data_dir)
    judged = audits.with_total_difference(read_trip_records(spark, data_dir))
    storage.parquet_sink(judged.filter("verdict IN ('over', 'under')"), lake.path("claims"))
    return audits.total_amount_audit(judged)


def stable_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows numbered by landing time, delivery and values, stored; a rebuild gives the same numbers."""
    lake = _lake(spark, "stable_trip_ids", data_dir)
    landed = read_trip_files(spark, data_dir).select("file_id", "landed_at")
    rows = silver_with_file(read_trip_records(spark, data_dir)).join(landed, "file_id", "left")
    order = [F.col("landed_at").asc_nulls_last(), F.col("file_id"), *map(F.col, SILVER_COLUMNS)]
    numbered = ranges.number_rows(rows, order, "trip_id").select("trip_id", "file_id", *SILVER_COLUMNS)
    storage.parquet_sink(numbered, lake.path("numbered_trips"))
    return spark.read.parquet(lake.path("numbered_trips"))


def checked_delivery_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold rows of complete deliveries, each file once, and store the lines of held ones apart."""
    lake, lines = _lake(spark, "checked_delivery_publish", data_dir), read_trip_records(spark, data_dir)
    storage.parquet_sink(deliveries.publication(lines, read_trip_files(spark, data_dir)), lake.path("publication"))
    status = spark.read.parquet(lake.path("publication"))

    def of(kind: str) -> DataFrame:
        return lines.join(status.filter(F.col("status") == kind).select("file_id"), "file_id", "left_semi")

    storage.parquet_sink(of("held"), lake.path("held_lines"))
    storage.parquet_sink(to_gold(silver_with_file(of("published")), keep=["file_id"]), lake.path("published_gold"))
    rows = spark.read.parquet(lake.path("published_gold")).groupBy("file_id").agg(F.count(F.lit(1)).alias("gold_rows"))
    return status.join(rows, "file_id", "left").select("file_id", "status", F.coalesce("gold_rows", F.lit(0)).alias("gold_rows"))


def zone_history_star(spark: SparkSession, gold: DataFrame, locations: DataFrame, lake: pipeline.Lake, database: str) -> DataFrame:
    """Store and register the location dimension with its versions (``locations``, see :mod:`triplake.operators.history`) and
    the wide table with the zone names valid at pickup. Returns each version with its number of pickups and drop-offs."""
    storage.ensure_database(spark, database, lake.path(f"catalog/{database}.db"))
    order = Window.partitionBy("location_id").orderBy(F.col("valid_from").asc_nulls_first())
    storage.parquet_sink(locations.withColumn("version", F.row_number().over(order)), lake.path("dim_location_history"))
    versions = storage.external_parquet_table(spark, database, "dim_location_history", lake.path("dim_location_history"))
    roles = {"pickup_location_id": "pickup", "dropoff_location_id": "dropoff"}
    named = history.as_of_join(gold, versions, "location_id", roles, "pickup_datetime", ["borough", "zone", "version"])
    ids = [*roles, "pickup_version", "dropoff_version"]
    # Trips get their names here, so the usual labels are added with an empty lookup.
    names = ["pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"]
    no_zones = spark.createDataFrame([], "LocationID int, Borough string, Zone string")
    kept = named.withColumnsRenamed({c: f"{c}_then" for c in names})
    wide = label_gold(kept, no_zones, keep=[*ids, *(f"{c}_then" for c in names)]).drop(*names).withColumnsRenamed({f"{c}_then": c for c in names})
    storage.parquet_sink(wide.select(*WIDE_COLUMNS, *ids), lake.path("trip_analytics"))
    stored = storage.external_parquet_table(spark, database, "trip_analytics", lake.path("trip_analytics"))
    ends = F.array(*(F.struct(F.col(c).alias("location_id"), F.col(f"{role}_version").alias("version"), F.lit(role).alias("role")) for c, role in roles.items()))
    used = stored.select(F.inline(ends)).groupBy("location_id", "version").agg(*(F.count_if(F.col("role") == role).alias(f"{role}s") for role in roles.values()))
    counts = [F.coalesce(f"{role}s", F.lit(0)).alias(f"{role}s") for role in roles.values()]
    return versions.join(used, ["location_id", "version"], "left").select("location_id", *history.VALIDITY, "borough", "zone", "service_zone", *counts)


def corrected_trips(spark: SparkSession, data_dir: str, trips: DataFrame) -> DataFrame:
    """Store the pairs of rows (silver columns and a unique ``id``) that record the same trip with slightly changed values."""
    lake = _lake(spark, "corrected_trips", data_dir)
    storage.parquet_sink(corrections.corrected_trips(trips, "id"), lake.path("pairs"))
    return spark.read.parquet(lake.path("pairs"))
