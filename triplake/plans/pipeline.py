"""The stored pipeline: bronze, silver (with quarantine), quality gate, gold and the
star schema, each stage reading what the previous stage stored.

Every sink replaces its target, so a rerun after a failure or a completed run
leaves the same files as one clean run. Row counts are taken with
``DataFrame.observe`` while a layer is written, so auditing costs no extra scan.
Errors propagate: a failed stage stops the run.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.functions.expressions import money_sum
from triplake.operators import dimensional
from triplake.operators.cleaning import drop_index_column, rejection_reasons, silver_keep_condition, silver_with_file, to_silver
from triplake.operators.deliveries import kept_deliveries, lines_per_file
from triplake.operators.enrich import to_gold
from triplake.operators.quality import enforce_quality
from triplake.schemas import (
    BRONZE_COLUMNS,
    DIM_DATE_SCHEMA,
    DIM_LOCATION_SCHEMA,
    DIM_PAYMENT_SCHEMA,
    DIM_RATECODE_SCHEMA,
    DIM_VENDOR_SCHEMA,
    FACT_SCHEMA,
    GOLD_COLUMNS,
    GOLD_SCHEMA,
)
from triplake.session import cut_lineage
from triplake.sources import storage

log = logging.getLogger("triplake")

# Star tables: name -> (declared schema, key column). Dimensions and the fact are
# stored as headed text; the wide table as Parquet.
DIMENSIONS = {
    "dim_payment": (DIM_PAYMENT_SCHEMA, "payment_type_id"),
    "dim_date": (DIM_DATE_SCHEMA, "date_id"),
    "dim_location": (DIM_LOCATION_SCHEMA, "location_id"),
    "dim_vendor": (DIM_VENDOR_SCHEMA, "vendor_id"),
    "dim_ratecode": (DIM_RATECODE_SCHEMA, "ratecode_id"),
}
STAR_TABLES = list(DIMENSIONS) + ["facts_trip", "trip_analytics"]

# Dimensions are small (codes, calendar dates, zones); write them as one file each.
DIMENSION_FILES = 1


@dataclass(frozen=True)
class Lake:
    """Folder layout of one pipeline's stored layers under ``root``."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def quarantine(self) -> str:
        return self.path("silver_quarantine")

    @property
    def gold(self) -> str:
        return self.path("gold")

    def star(self, table: str) -> str:
        return self.path(f"star/{table}")


@dataclass
class StageCounts:
    """Row counts of one full refresh, in stage order."""

    counts: dict[str, int] = field(default_factory=dict)

    def record(self, stage: str, rows: int) -> None:
        self.counts[stage] = int(rows)
        log.info("stage %s: %d rows", stage, rows)


def _write_observed(df: DataFrame, name: str, write) -> int:
    """Write ``df`` with ``write(df)`` and return its row count, observed in the same job."""
    obs = Observation(name)
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


# ---- layers -------------------------------------------------------------------------


def bronze_layer(spark: SparkSession, raw: DataFrame, lake: Lake, counts: StageCounts | None = None) -> DataFrame:
    """Store raw lines as bronze (every column but the exporter index, values
    unchanged, nothing dropped) and return the stored layer."""
    bronze = drop_index_column(raw).select(*BRONZE_COLUMNS)
    rows = _write_observed(bronze, "bronze", lambda d: storage.parquet_sink(d, lake.bronze))
    if counts is not None:
        counts.record("raw", rows)
    else:
        log.info("bronze: %d rows", rows)
    return spark.read.parquet(lake.bronze)


def silver_layer(spark: SparkSession, bronze: DataFrame, lake: Lake, counts: StageCounts | None = None) -> DataFrame:
    """Clean bronze into silver, log the row counts before and after cleaning, store
    silver and return the stored layer. The count before cleaning is taken from the
    bronze write when this run recorded it."""
    before = counts.counts["raw"] if counts is not None and "raw" in counts.counts else bronze.count()
    after = _write_observed(to_silver(bronze), "silver", lambda d: storage.parquet_sink(d, lake.silver))
    log.info("silver: %d rows before cleaning, %d after", before, after)
    if counts is not None:
        counts.record("silver", after)
    return spark.read.parquet(lake.silver)


def quarantine_layer(spark: SparkSession, lines: DataFrame, lake: Lake) -> DataFrame:
    """Store the lines cleaning rejects beside silver, each with every failing check,
    replacing an earlier quarantine; return the stored rows."""
    rejected = lines.filter(~silver_keep_condition(lines)).select(
        *BRONZE_COLUMNS, rejection_reasons(lines).alias("reasons")
    )
    storage.parquet_sink(rejected, lake.quarantine)
    return spark.read.parquet(lake.quarantine)


def quality_gate(silver: DataFrame) -> DataFrame:
    """Fail on any quality-rule violation; otherwise return the five-row report."""
    return enforce_quality(silver)


def gold_layer(
    spark: SparkSession, silver: DataFrame, lake: Lake, database: str | None = None, counts: StageCounts | None = None
) -> DataFrame:
    """Enrich silver into gold, log its count, store it and register it as table
    ``gold`` over its files when ``database`` is given; return the stored layer."""
    rows = _write_observed(to_gold(silver), "gold", lambda d: storage.parquet_sink(d, lake.gold))
    if counts is not None:
        counts.record("gold", rows)
    else:
        log.info("gold: %d rows", rows)
    if database:
        storage.ensure_database(spark, database, lake.path(f"catalog/{database}.db"))
        return storage.external_parquet_table(spark, database, "gold", lake.gold)
    return spark.read.parquet(lake.gold)


def _check_unique(df: DataFrame, key: str, table: str) -> int:
    """Fail when a key value occurs on more than one row; return the row count.
    One aggregation gives both, so the count used for the broadcast decision of a
    dimension costs no extra job."""
    rows, worst, example = (
        df.groupBy(key)
        .count()
        .agg(F.sum("count"), F.max("count"), F.max_by(key, "count"))
        .first()
    )
    if worst is not None and worst > 1:
        raise ValueError(f"duplicate key {key}={example!r} in {table} ({worst} rows)")
    return int(rows or 0)


def star_schema(
    spark: SparkSession,
    gold: DataFrame,
    zones: DataFrame,
    lake: Lake,
    database: str,
    counts: StageCounts | None = None,
) -> DataFrame:
    """Build, store and register the star schema from stored gold; return the wide table.

    Dimensions and the fact are written as headed text and registered with their
    declared types; the wide table is written as Parquet. The zone lookup and every
    dimension must have unique keys, or the build fails before the fact is joined.
    Every table is dropped and re-registered, so reruns replace rather than append.
    """
    storage.ensure_database(spark, database, lake.path(f"catalog/{database}.db"))
    _check_unique(zones, "LocationID", "taxi_zones")
    built = dimensional.star_dimensions(gold, zones)

    def store(name: str) -> int:
        schema, key = DIMENSIONS[name]
        storage.csv_sink(built[name], lake.star(name), num_files=DIMENSION_FILES)
        return _check_unique(storage.csv_scan(spark, lake.star(name), schema), key, name)

    # The five dimensions are independent small jobs; submitting them together
    # keeps the cluster busy instead of running them one after another.
    with ThreadPoolExecutor(max_workers=len(built)) as pool:
        row_counts = dict(zip(built, pool.map(store, built)))
    stored = {}
    for name in built:
        schema, _ = DIMENSIONS[name]
        table = storage.external_csv_table(spark, database, name, lake.star(name), schema)
        stored[name] = F.broadcast(table) if row_counts[name] <= dimensional.BROADCAST_ROW_LIMIT else table

    fact_rows = _write_observed(dimensional.fact_trips(gold), "fact", lambda d: storage.csv_sink(d, lake.star("facts_trip")))
    fact = storage.external_csv_table(spark, database, "facts_trip", lake.star("facts_trip"), FACT_SCHEMA)
    if counts is not None:
        counts.record("fact", fact_rows)

    wide = dimensional.trip_analytics(
        fact,
        stored["dim_date"],
        stored["dim_location"],
        stored["dim_vendor"],
        stored["dim_ratecode"],
        stored["dim_payment"],
        checked=False,
    )
    wide_rows = _write_observed(wide, "wide", lambda d: storage.parquet_sink(d, lake.star("trip_analytics")))
    if counts is not None:
        counts.record("wide", wide_rows)
    return storage.external_parquet_table(spark, database, "trip_analytics", lake.star("trip_analytics"))


def full_refresh(
    spark: SparkSession, raw: DataFrame, zones: DataFrame, lake: Lake, database: str, files: DataFrame | None = None
) -> tuple[DataFrame, StageCounts]:
    """Full refresh: bronze, silver, quality gate, gold, star schema, in order, each
    stage reading the stored previous layer. Returns the wide table and stage counts.
    Any stage error propagates and stops the run.

    With ``files``, the delivery log, gold is stored by source month, so that single months
    can be refreshed later (:func:`refresh_month`) and the star rebuilt from the same store
    (:func:`rebuild_star`)."""
    counts = StageCounts()
    bronze = bronze_layer(spark, raw, lake, counts)
    silver = silver_layer(spark, bronze, lake, counts)
    quality_gate(silver)
    if files is None:
        gold = gold_layer(spark, silver, lake, database, counts)
    else:
        gold = gold_by_source_layer(spark, bronze, files, lake, counts).drop("source_month")
    wide = star_schema(spark, gold, zones, lake, database, counts)
    return wide, counts


# ---- gold by source month ----------------------------------------------------------

MONTH_PARTITIONS = ["pickup_year", "pickup_month"]


def gold_by_source_path(lake: Lake) -> str:
    return lake.path("gold_by_source")


def month_gold_schema() -> T.StructType:
    """Stored schema of gold by source month, partition columns included."""
    return T.StructType(
        list(GOLD_SCHEMA.fields)
        + [T.StructField("source_month", T.StringType()), T.StructField("pickup_year", T.IntegerType())]
    )


def gold_with_source(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Gold rows of raw lines with ``source_month``, the trip month that their delivery claims (NULL
    without a log row), and ``pickup_year``."""
    months = files.select("file_id", F.col("trip_month").alias("source_month"))
    gold = to_gold(silver_with_file(lines).join(months, "file_id", "left"), keep=["source_month"])
    return gold.withColumn("pickup_year", F.year("pickup_datetime"))


def gold_by_source_layer(
    spark: SparkSession, lines: DataFrame, files: DataFrame, lake: Lake, counts: StageCounts | None = None
) -> DataFrame:
    """Store the gold rows of all lines by source month, replacing every month."""
    partitions = ["source_month", *MONTH_PARTITIONS]
    rows = _write_observed(
        gold_with_source(lines, files), "gold", lambda d: storage.parquet_sink(d, gold_by_source_path(lake), partition_by=partitions)
    )
    if counts is not None:
        counts.record("gold", rows)
    return read_gold_by_source(spark, lake)


def _replace_month(gold: DataFrame, month: str, lake: Lake) -> None:
    """Replace exactly the ``source_month=M`` subtree of the store."""
    storage.parquet_sink(gold.drop("source_month"), f"{gold_by_source_path(lake)}/source_month={month}", partition_by=MONTH_PARTITIONS)


def refresh_month(spark: SparkSession, trips: DataFrame, files: DataFrame, month: str, lake: Lake) -> DataFrame:
    """Rebuild gold for the deliveries claiming trip month ``month`` (yyyy-MM).

    Stored gold is laid out as ``source_month=M/pickup_year=Y/pickup_month=N``; the
    refresh overwrites exactly the ``source_month=M`` subtree, so rows sourced from
    other months are untouched, and running it twice stores the same rows as once.
    Lines picked up in another month keep their own pickup time and land in that
    month's pickup partition. Returns the stored rows of ``month``.
    """
    month_files = files.filter(F.col("trip_month") == F.lit(month))
    lines = trips.join(month_files.select("file_id"), "file_id", "left_semi")
    _replace_month(gold_with_source(lines, month_files), month, lake)
    return read_gold_by_source(spark, lake).filter(F.col("source_month") == F.lit(month))


def read_gold_by_source(spark: SparkSession, lake: Lake) -> DataFrame:
    """All gold rows stored by source month, with that month."""
    root = gold_by_source_path(lake)
    return (
        spark.read.schema(month_gold_schema())
        .option("basePath", root)
        .parquet(root)
        .select(*GOLD_COLUMNS, "source_month")
    )


def rebuild_star(spark: SparkSession, zones: DataFrame, lake: Lake, database: str) -> DataFrame:
    """Rebuild the star schema from gold stored by source month; return the wide table."""
    return star_schema(spark, read_gold_by_source(spark, lake).drop("source_month"), zones, lake, database)


def restate_redeliveries(
    spark: SparkSession, trips: DataFrame, files: DataFrame, zones: DataFrame, lake: Lake, database: str
) -> DataFrame:
    """Make each delivered file count once in gold stored by source month, and rebuild the star.

    Only the source months that lose lines are replaced. Returns trips and revenue per pickup
    year and month before (over all lines) and after (over the store), so a second run changes
    nothing and reports the same."""
    dropped = kept_deliveries(trips, files).filter(~F.col("keep")).join(lines_per_file(trips), "file_id").select("file_id")
    dropped = cut_lineage(dropped.join(files.select("file_id", "trip_month"), "file_id"))
    months = sorted(r[0] for r in dropped.select("trip_month").distinct().collect())
    kept = gold_with_source(trips.join(dropped, "file_id", "left_anti"), files).filter(F.col("source_month").isin(months))
    # The new rows of all months come from one pass over the lines, then each month takes its own.
    staged = lake.path("gold_restated")
    storage.parquet_sink(kept, staged, partition_by=["source_month"])
    restated = spark.read.schema(month_gold_schema()).parquet(staged)
    for month in months:
        _replace_month(restated.filter(F.col("source_month") == month), month, lake)
    rebuild_star(spark, zones, lake, database)

    def totals(gold: DataFrame, when: str) -> DataFrame:
        pickup = [F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")]
        return gold.groupBy(*pickup).agg(
            F.count(F.lit(1)).alias(f"trips_{when}"), money_sum("total_amount").cast("double").alias(f"revenue_{when}")
        )

    before, after = totals(to_gold(to_silver(trips)), "before"), totals(read_gold_by_source(spark, lake), "after")
    return before.join(after, ["year", "month"], "left").select(
        "year", "month", "trips_before", F.coalesce("trips_after", F.lit(0)).alias("trips_after"),
        "revenue_before", F.coalesce("revenue_after", F.lit(0.0)).alias("revenue_after"),
    )
