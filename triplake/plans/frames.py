"""Lazy layer plans over a folder of raw tables (no writes).

These build bronze, silver, gold and wide rows straight from the raw tables, so a
single query can be answered without a stored pipeline; Catalyst prunes the columns
each query needs and pushes the cleaning comparisons into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.operators.cleaning import drop_index_column, to_silver
from triplake.operators.dimensional import label_gold
from triplake.operators.enrich import to_gold
from triplake.sources.tables import read_taxi_zones, read_trip_records


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trip_records(spark, data_dir)


def bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_index_column(read_trip_records(spark, data_dir))


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_silver(read_trip_records(spark, data_dir))


def gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_gold(silver_rows(spark, data_dir))


def wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide (labelled) trip rows in one pass over the raw lines."""
    return label_gold(gold_rows(spark, data_dir), read_taxi_zones(spark, data_dir))
