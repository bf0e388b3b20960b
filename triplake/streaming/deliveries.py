"""Streaming jobs over landed trip deliveries.

Every job follows the log of a landing folder (see :mod:`triplake.streaming.landing`) and
handles the deliveries that each micro-batch announces as one unit: it reads their lines,
writes its results to the batch's own folder and only then commits. A batch that is replayed
after a failure replaces its own output, so nothing is lost or repeated.

By default a job processes everything announced so far and stops, and calling it again
later resumes from its checkpoint; with ``interval`` it keeps running and returns the
running query. Output and checkpoint folders must be on shared storage.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplake.functions.expressions import clock_hour, money_sum
from triplake.operators.cleaning import rejection_reasons, silver_keep_condition, silver_with_file
from triplake.operators.enrich import to_gold
from triplake.schemas import BRONZE_COLUMNS
from triplake.streaming.landing import arrival_stream, delivery_lines

BATCH_COLUMN = "batch_id"

# A line counts for its pickup hour only if the hour ends at most this long before
# the line's delivery landed.
LATENESS_LIMIT_DAYS = 35


def follow_deliveries(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    process: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery | None:
    """Call ``process(lines, batch_id)`` with the lines of each batch of newly announced deliveries.

    Without ``interval``: process every announced delivery not yet committed, then stop
    (errors propagate). With ``interval`` (such as ``"1 minute"``): keep running,
    checking the log at that interval, and return the running query.
    """

    def run(arrivals: DataFrame, batch_id: int) -> None:
        arrived = arrivals.collect()  # one small row per delivery of a log file
        if arrived:
            process(delivery_lines(spark, landing_dir, arrived), batch_id)

    writer = arrival_stream(spark, landing_dir).writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir)
    if interval is not None:
        return writer.trigger(processingTime=interval).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(rows: DataFrame, root: str, batch_id: int) -> None:
    """Store a batch's rows in its own folder, replacing those of an earlier attempt."""
    rows.write.mode("overwrite").parquet(batch_path(root, batch_id))


def earlier_batches(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """Rows written under ``root`` by batches before ``batch_id``, with their batch; None before the first."""
    try:
        rows = spark.read.parquet(root)
    except AnalysisException as error:
        # A first attempt that failed can leave a folder without files.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return rows.filter(F.col(BATCH_COLUMN) < batch_id)


def latest_batch(rows: DataFrame) -> int | None:
    """The last batch that wrote any of the rows."""
    return rows.agg(F.max(BATCH_COLUMN)).first()[0]


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All rows written one folder per batch under ``root`` (batch column dropped)."""
    return spark.read.parquet(root).drop(BATCH_COLUMN)


def ingest_deliveries(
    spark: SparkSession, landing_dir: str, bronze_dir: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery | None:
    """Append each landed delivery to bronze exactly once (all columns but the
    index, plus landed_at of the delivery), in landing order."""

    def process(lines: DataFrame, batch_id: int) -> None:
        write_batch(lines.select(*BRONZE_COLUMNS, "landed_at"), bronze_dir, batch_id)

    return follow_deliveries(spark, landing_dir, checkpoint_dir, process, interval)


def clean_deliveries(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery | None:
    """Clean each delivery into ``out_dir/silver`` (silver rows with file_id) and
    put its rejected lines into ``out_dir/quarantine`` with every failing check."""

    def process(lines: DataFrame, batch_id: int) -> None:
        rejected = lines.filter(~silver_keep_condition(lines)).select(
            *BRONZE_COLUMNS, rejection_reasons(lines).alias("reasons")
        )
        # The two writes run together; the batch commits only after both succeed.
        with ThreadPoolExecutor(max_workers=2) as pool:
            writes = [
                pool.submit(write_batch, silver_with_file(lines), f"{out_dir}/silver", batch_id),
                pool.submit(write_batch, rejected, f"{out_dir}/quarantine", batch_id),
            ]
            for write in writes:
                write.result()

    return follow_deliveries(spark, landing_dir, checkpoint_dir, process, interval)


def daily_revenue(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery | None:
    """Keep trips and exact revenue per pickup date up to date as deliveries land.

    Each batch stores what its deliveries add to each date, so late lines update earlier
    dates and nothing is dropped for lateness."""

    def process(lines: DataFrame, batch_id: int) -> None:
        gold = to_gold(silver_with_file(lines).drop("file_id"))
        added = gold.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
            F.count(F.lit(1)).alias("trips"), money_sum("total_amount").alias("revenue")
        )
        write_batch(added, out_dir, batch_id)

    return follow_deliveries(spark, landing_dir, checkpoint_dir, process, interval)


def read_daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Trips and revenue per pickup date over all batches so far."""
    return spark.read.parquet(out_dir).groupBy("pickup_date").agg(
        F.sum("trips").alias("trips"), F.sum("revenue").cast("decimal(18,2)").alias("revenue")
    )


def hourly_zone_demand(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    lateness_days: int = LATENESS_LIMIT_DAYS,
    interval: str | None = None,
) -> StreamingQuery | None:
    """Trips per (pickup clock hour, pickup zone) of the landed deliveries.

    A line counts only if its hour ends no more than ``lateness_days`` before its
    delivery landed (lines of deliveries without a landing time always count). Deliveries
    are announced in landing order, so an hour is final once a delivery lands later than
    that after it. Each batch stores the hours that became final, once, and the open ones,
    which the next batch takes over. A later line without a landing time adds a correction.
    """
    last_chance = F.col("window_start") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {int(lateness_days)} DAYS")

    def process(lines: DataFrame, batch_id: int) -> None:
        hours = lines.filter(silver_keep_condition(lines)).select(
            clock_hour("tpep_pickup_datetime").alias("window_start"), F.col("PULocationID").alias("pickup_location_id"), "landed_at"
        )
        counted = hours.filter(F.col("landed_at").isNull() | (last_chance >= F.col("landed_at")))
        trips = counted.groupBy("window_start", "pickup_location_id").agg(F.count(F.lit(1)).alias("trips"))
        earlier = earlier_batches(spark, out_dir, batch_id)
        if earlier is not None:
            still_open = earlier.filter((F.col(BATCH_COLUMN) == latest_batch(earlier)) & ~F.col("final"))
            trips = trips.unionByName(still_open.select(*trips.columns))
            trips = trips.groupBy("window_start", "pickup_location_id").agg(F.sum("trips").alias("trips"))
        # As text, because Python would give the literal a time zone.
        newest = lines.agg(F.max("landed_at").cast("string")).first()[0]
        final = F.coalesce(last_chance < F.lit(newest).cast("timestamp_ntz"), F.lit(False))
        write_batch(trips.withColumn("final", final), out_dir, batch_id)

    return follow_deliveries(spark, landing_dir, checkpoint_dir, process, interval)


def read_hourly_zone_demand(spark: SparkSession, out_dir: str) -> DataFrame:
    """Trips per hour and zone: the final hours of all batches and the open ones of the latest."""
    rows = spark.read.parquet(out_dir)
    current = rows.filter(F.col("final") | (F.col(BATCH_COLUMN) == latest_batch(rows)))
    return current.groupBy("window_start", "pickup_location_id").agg(F.sum("trips").alias("trips"))


def delivery_monitor(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery | None:
    """Per landed delivery: lines, lines cleaning rejects, and lines whose pickup is
    NULL or in another month than the delivery claims (NULL when it claims none)."""

    def process(lines: DataFrame, batch_id: int) -> None:
        month = F.date_format("tpep_pickup_datetime", "yyyy-MM")
        off = F.col("tpep_pickup_datetime").isNull() | (month != F.col("trip_month"))
        found = lines.groupBy("file_id", "landed_at", "trip_month").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(~silver_keep_condition(lines)).alias("rejected"),
            F.count_if(off).alias("off_month"),
        )
        off_month = F.when(F.col("trip_month").isNotNull(), F.col("off_month")).alias("off_month")
        write_batch(found.select("file_id", "landed_at", "lines", "rejected", off_month), out_dir, batch_id)

    return follow_deliveries(spark, landing_dir, checkpoint_dir, process, interval)
