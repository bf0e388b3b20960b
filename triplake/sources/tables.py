"""Reading the raw trip tables with declared schemas (no type inference)."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.schemas import RAW_TRIP_SCHEMA, TRIP_FILES_SCHEMA, ZONES_SCHEMA
from triplake.sources.headed_csv import FILE, HeadedCsv


def table_path(data_dir: str, name: str) -> str:
    """Path of a Parquet table ``name`` stored in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip lines, one row per landed line, with the declared raw schema."""
    return spark.read.schema(RAW_TRIP_SCHEMA).parquet(table_path(data_dir, "trip_records"))


def read_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of landed trip files, one row per delivery."""
    return spark.read.schema(TRIP_FILES_SCHEMA).parquet(table_path(data_dir, "trip_files"))


def read_file_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name each delivery was uploaded under."""
    return spark.read.schema("file_id long, upload_name string").parquet(table_path(data_dir, "file_uploads"))


def read_taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup (a fixed-size table of about 265 zones)."""
    return spark.read.schema(ZONES_SCHEMA).parquet(table_path(data_dir, "taxi_zones"))


def read_trip_csv(spark: SparkSession, path: str | list[str], file_id: int | Column | None = None) -> DataFrame:
    """Raw trip lines from landed headed CSV files, typed by the declared raw schema.

    Columns are bound by each file's own header, so files with and without the exporter's
    blank index column (read as ``_c0``), or with another order of columns, load alike in one
    call; a raw column missing from a file is NULL. Unparsable values become NULL. Unquoted
    nothing is NULL and quoted nothing is empty text. ``file_id`` fills the delivery column when
    the files do not carry one; as a column it may refer to ``source_file``, the line's file.
    """
    spark.dataSource.register(HeadedCsv)
    reader = spark.read.format(HeadedCsv.name()).option("columns", ",".join(RAW_TRIP_SCHEMA.names))
    text = reader.option("paths", json.dumps([path] if isinstance(path, str) else path)).load()
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in RAW_TRIP_SCHEMA.fields}
    if file_id is not None:
        typed["file_id"] = F.coalesce(typed["file_id"], file_id if isinstance(file_id, Column) else F.lit(file_id).cast("long"))
    return text.select(*(value.alias(name) for name, value in typed.items()))


def delivery_of_file() -> Column:
    """The delivery in whose folder (``file_id=N``) a CSV line's file lies."""
    return F.regexp_extract(FILE, "file_id=([0-9]+)", 1).try_cast("long")
