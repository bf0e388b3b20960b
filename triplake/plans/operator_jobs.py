"""One job per library operator, each applying the operator to the raw tables in
``data_dir`` and returning its result, so every building block can be run (and
timed) on its own by name. Jobs that write use their own lake folder and return
the stored rows read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions import expressions as X
from triplake.operators import cleaning, dimensional, profiling, quality
from triplake.plans.frames import gold_rows, raw_lines, wide_rows
from triplake.schemas import (
    DIM_VENDOR_SCHEMA,
    PAYMENT_DEFAULT,
    PAYMENT_LABELS,
    SILVER_SOURCE_COLUMNS,
    ZONES_SCHEMA,
)
from triplake.session import cut_lineage, job_database, job_lake_dir
from triplake.sources import storage
from triplake.sources.tables import read_taxi_zones


def _dir(spark: SparkSession, job: str, data_dir: str) -> str:
    return job_lake_dir(spark, job, data_dir)


# ---- scans, sinks and catalog ---------------------------------------------------


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone lookup written as headed CSV and scanned back with inferred types."""
    path = _dir(spark, "csv_scan", data_dir) + "/zones_csv"
    storage.csv_sink(read_taxi_zones(spark, data_dir), path, num_files=1)
    return storage.csv_scan(spark, path)


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows replaced at a Parquet path and read back."""
    path = _dir(spark, "parquet_sink", data_dir) + "/gold"
    storage.parquet_sink(gold_rows(spark, data_dir), path)
    return spark.read.parquet(path)


def compact_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone lookup written as a single Parquet file (a bounded file count), read back."""
    path = _dir(spark, "compact_output", data_dir) + "/zones"
    storage.parquet_sink(read_taxi_zones(spark, data_dir), path, num_files=1)
    return spark.read.parquet(path)


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor dimension written as headed CSV (a label with a comma is quoted) and
    read back with its declared types."""
    path = _dir(spark, "csv_sink", data_dir) + "/dim_vendor"
    storage.csv_sink(dimensional.dim_vendor(gold_rows(spark, data_dir)), path, num_files=1)
    return storage.csv_scan(spark, path, DIM_VENDOR_SCHEMA)


def external_parquet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold registered as an external Parquet table and scanned through the catalog."""
    root = _dir(spark, "external_parquet_table", data_dir)
    storage.parquet_sink(gold_rows(spark, data_dir), root + "/gold")
    database = job_database("external_parquet_table", data_dir)
    storage.ensure_database(spark, database, root + f"/catalog/{database}.db")
    return storage.external_parquet_table(spark, database, "gold", root + "/gold")


def external_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone lookup stored as headed CSV and registered with its declared schema."""
    root = _dir(spark, "external_csv_table", data_dir)
    storage.csv_sink(read_taxi_zones(spark, data_dir), root + "/zones", num_files=1)
    database = job_database("external_csv_table", data_dir)
    storage.ensure_database(spark, database, root + f"/catalog/{database}.db")
    return storage.external_csv_table(spark, database, "taxi_zones", root + "/zones", ZONES_SCHEMA)


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone table registered twice in a row: the second registration replaces the
    first, so the table holds the lookup once."""
    root = _dir(spark, "replace_table", data_dir)
    storage.parquet_sink(read_taxi_zones(spark, data_dir), root + "/zones")
    database = job_database("replace_table", data_dir)
    storage.ensure_database(spark, database, root + f"/catalog/{database}.db")
    storage.external_parquet_table(spark, database, "taxi_zones", root + "/zones")
    return storage.external_parquet_table(spark, database, "taxi_zones", root + "/zones")


def temp_view_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide rows queried by name with SQL: trips and revenue per pickup borough."""
    view = "trip_analytics_" + job_database("view", data_dir).split("_")[-1]
    return storage.temp_view_sql(
        wide_rows(spark, data_dir),
        view,
        f"SELECT pickup_borough, count(*) AS trips, "
        f"CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue "
        f"FROM {view} GROUP BY pickup_borough",
    )


# ---- projections and predicates ----------------------------------------------------


def drop_index_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines without the exporter's index column."""
    return cleaning.drop_index_column(raw_lines(spark, data_dir))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines projected to the twelve trip columns."""
    return cleaning.project_columns(raw_lines(spark, data_dir), SILVER_SOURCE_COLUMNS)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve trip columns with timestamps and zone IDs renamed."""
    return cleaning.rename_columns(cleaning.project_columns(raw_lines(spark, data_dir)))


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renamed lines whose four measures are all strictly positive."""
    return cleaning.filter_positive(cleaning.rename_columns(cleaning.project_columns(raw_lines(spark, data_dir))))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renamed lines with no NULL or NaN in the twelve trip columns."""
    return cleaning.drop_incomplete(cleaning.rename_columns(cleaning.project_columns(raw_lines(spark, data_dir))))


# ---- quality rules -----------------------------------------------------------------


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of vendor and pickup on renamed raw lines."""
    return quality.check_not_null(cleaning.rename_columns(raw_lines(spark, data_dir)))


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative distance and fare counts on raw lines."""
    return quality.check_non_negative(raw_lines(spark, data_dir))


def check_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of raw lines with passengers <= 0."""
    return quality.check_positive(raw_lines(spark, data_dir))


# ---- scalar functions ----------------------------------------------------------------


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup hour, day of month and month of every raw line."""
    parts = X.time_parts("tpep_pickup_datetime")
    return raw_lines(spark, data_dir).select(
        "file_id", "tpep_pickup_datetime", parts["hour"].alias("hour"), parts["day"].alias("day"), parts["month"].alias("month")
    )


def decode_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw store-and-forward text with its decoded label."""
    return (
        raw_lines(spark, data_dir)
        .select("store_and_fwd_flag")
        .distinct()
        .withColumn("decoded", X.decode_flag("store_and_fwd_flag"))
    )


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger count and rate code of raw lines truncated to int (NULL when out of range)."""
    return raw_lines(spark, data_dir).select(
        "passenger_count",
        X.cast_numeric("passenger_count", "int").alias("passenger_count_int"),
        "RatecodeID",
        X.cast_numeric("RatecodeID", "int").alias("ratecode_int"),
    )


def duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-minute duration of every raw line with both timestamps."""
    return raw_lines(spark, data_dir).select(
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        X.duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("trip_duration"),
    )


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pickup dates of raw lines as yyyymmdd integers."""
    return raw_lines(spark, data_dir).select(X.date_key("tpep_pickup_datetime").alias("date_id")).distinct()


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct gold pickup dates with year, month, day and weekday (Sunday = 1)."""
    dates = gold_rows(spark, data_dir).select(F.to_date("pickup_datetime").alias("d")).distinct()
    parts = X.calendar_parts("d")
    return dates.select("d", *[c.alias(n) for n, c in parts.items()])


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw payment codes with their labels."""
    return (
        raw_lines(spark, data_dir)
        .select("payment_type")
        .distinct()
        .withColumn("label", X.decode_labels("payment_type", PAYMENT_LABELS, PAYMENT_DEFAULT))
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold row count and distinct surrogate keys (equal: the key is unique)."""
    keyed = gold_rows(spark, data_dir).select(X.surrogate_key().alias("trip_id"))
    return keyed.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("trip_id").alias("distinct_ids"))


def format_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact revenue per payment code in gold, as formatted text."""
    return gold_rows(spark, data_dir).groupBy("payment_type").agg(
        X.format_amount(X.money_sum("total_amount")).alias("revenue")
    )


def rounded_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare over distance per gold trip, rounded half up to two places."""
    return gold_rows(spark, data_dir).select(
        "fare_amount", "trip_distance", X.rounded_ratio("fare_amount", "trip_distance").alias("fare_per_distance")
    )


def unit_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gold duration per pickup hour as text ending in ' MINS'."""
    return gold_rows(spark, data_dir).groupBy("pickup_hour").agg(
        X.unit_suffix(X.half_up_mean(F.sum("trip_duration"), F.count("trip_duration")), " MINS").alias("avg_duration")
    )


# ---- joins, sets, counts, sorts -----------------------------------------------------------


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup zones whose ID is used by a gold trip (a semi join)."""
    gold = gold_rows(spark, data_dir)
    return dimensional.lookup_join(
        read_taxi_zones(spark, data_dir), "LocationID", dimensional.location_ids_used(gold), "location_id"
    )


def dimension_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip fact with vendor names attached from the vendor dimension.

    The dimension is stored first, so its size is known and the fact isn't shuffled by its few vendors."""
    gold = gold_rows(spark, data_dir)
    vendors = cut_lineage(dimensional.dim_vendor(gold))
    return dimensional.dimension_left_join(dimensional.fact_trips(gold), vendors, "vendor_id", "vendor_id")


def role_playing_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold trips with pickup and drop-off borough and zone from one zone lookup."""
    zones = read_taxi_zones(spark, data_dir).select(
        F.col("LocationID").alias("location_id"), F.col("Borough").alias("borough"), F.col("Zone").alias("zone")
    )
    return dimensional.role_playing_join(
        gold_rows(spark, data_dir),
        zones,
        "location_id",
        {"pickup_location_id": "pickup", "dropoff_location_id": "dropoff"},
        {"borough": "borough", "zone": "zone"},
        checked=False,
    )


def union_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct zone IDs at either end of any gold trip."""
    return dimensional.location_ids_used(gold_rows(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (vendor, payment, rate code) combinations of raw lines; NULL is a value."""
    return profiling.distinct_values(raw_lines(spark, data_dir), ["VendorID", "payment_type", "RatecodeID"])


def count_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with distance zero or negative."""
    return profiling.count_where(raw_lines(spark, data_dir), F.col("trip_distance") <= 0, "nonpositive_distance")


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold trips sorted by pickup time, then zone IDs (ascending, NULLs first)."""
    return profiling.sort_rows(gold_rows(spark, data_dir), ["pickup_datetime", "pickup_location_id", "dropoff_location_id"])


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five pickup zone IDs with the most gold trips (ties by ID)."""
    counts = gold_rows(spark, data_dir).groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("trips"))
    return profiling.top_k(counts, "trips", "pickup_location_id", 5)

