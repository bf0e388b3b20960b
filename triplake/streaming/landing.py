"""Landed trip deliveries and the log that announces them.

A landing folder has two parts. ``lines`` holds each delivery's lines in a folder of its
own (``file_id=N``), in as many files as its writers made. ``arrivals`` is a log to which
a row is added once a delivery is complete. Streaming jobs follow the log, so they take
every delivery whole, however many files it has, and never see a half-written one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.schemas import RAW_TRIP_SCHEMA
from triplake.sources.tables import delivery_of_file, read_trip_csv

ARRIVALS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("trip_month", T.StringType()),
        T.StructField("format", T.StringType()),  # parquet or csv
    ]
)

# Most lines of one delivery that are gathered in one place.
PART_LINES = 500_000

# Spark passes rows on to this many places without holding them in memory; with more it would sort them first.
GATHER_PARTITIONS = 200


def lines_path(landing_dir: str) -> str:
    return f"{landing_dir.rstrip('/')}/lines"


def arrivals_path(landing_dir: str) -> str:
    return f"{landing_dir.rstrip('/')}/arrivals"


def gather_deliveries(lines: DataFrame, part_lines: int = PART_LINES) -> DataFrame:
    """The same lines with each delivery's brought together, to be written as few files. A writing task sorts all
    its lines by delivery in memory; here it gets a limited number of them, because Spark sizes the tasks by their
    data and a delivery of more than ``part_lines`` lines is gathered in parts."""
    parts = F.ceil(F.count(F.lit(1)) / part_lines).alias("parts")
    large = lines.groupBy("file_id").agg(parts).filter("parts > 1")  # few rows: each stands for many lines
    part = F.coalesce(F.pmod(F.xxhash64(*lines.columns), F.col("parts")), F.lit(0))
    placed = lines.join(F.broadcast(large), "file_id", "left").withColumn("part", part)
    return placed.hint("rebalance", GATHER_PARTITIONS, "file_id", "part").select(*lines.columns)


def write_deliveries(lines: DataFrame, landing_dir: str) -> None:
    """Write lines to the folders of their deliveries, all in one job and without a shuffle (for a large table,
    see :func:`gather_deliveries`). Writing a delivery again replaces it."""
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("file_id").parquet(lines_path(landing_dir))


def announce(deliveries: DataFrame, landing_dir: str) -> None:
    """Add complete deliveries (``file_id``, ``landed_at``, ``trip_month``, ``format``) to the log, as one file."""
    deliveries.select(*ARRIVALS_SCHEMA.names).repartition(1).write.mode("append").parquet(arrivals_path(landing_dir))


def arrival_stream(spark: SparkSession, landing_dir: str, log_files_per_batch: int = 1) -> DataFrame:
    """The log as a stream, oldest file first. Its rows are few and small; a copied log file keeps
    its old time and still counts."""
    return (
        spark.readStream.schema(ARRIVALS_SCHEMA)
        .option("maxFilesPerTrigger", log_files_per_batch)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
        .parquet(arrivals_path(landing_dir))
    )


def delivery_lines(spark: SparkSession, landing_dir: str, arrived: list[Row]) -> DataFrame:
    """All lines of the given deliveries with ``landed_at`` and ``trip_month`` from their log rows (NULL
    where the log has none). Only the folders of these deliveries are listed and read."""
    root = lines_path(landing_dir)
    folders: dict[str, list[str]] = {"parquet": [], "csv": []}
    for row in arrived:
        folders[row.format].append(f"{root}/file_id={row.file_id}")
    parts = []
    if folders["parquet"]:
        parts.append(spark.read.schema(RAW_TRIP_SCHEMA).option("basePath", root).parquet(*folders["parquet"]))
    if folders["csv"]:
        parts.append(read_trip_csv(spark, folders["csv"], delivery_of_file()))
    lines = reduce(DataFrame.unionByName, parts).select(*RAW_TRIP_SCHEMA.names)
    log = spark.createDataFrame(arrived, ARRIVALS_SCHEMA).drop("format")
    # The log rows of one batch are a local table of known size, so every line finds its row in place.
    return lines.join(F.broadcast(log), "file_id")
