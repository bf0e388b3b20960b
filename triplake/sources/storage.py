"""Storage: Parquet and headed-CSV scans and sinks, and catalog registration.

Sinks replace their target (a rerun never appends). Writes run in parallel, one
file per task; ``compact_output`` bounds the file count only when asked. Tables are
registered as external tables over the written files, so dropping a table keeps
its files and a rerun can re-register it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV. With ``schema`` columns are typed as declared (bound by
    position); without it types are inferred from the data (a full extra pass)."""
    reader = spark.read.option("header", "true").option("quote", '"').option("escape", '"')
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)



def compact_output(df: DataFrame, num_files: int | None) -> DataFrame:
    """Bound the number of output files (opt-in; ``None`` keeps the parallel layout). Only the
    finished rows move to the few writing tasks; the work before, such as a last aggregation,
    stays parallel. Meant for small tables."""
    return df.repartition(num_files) if num_files else df


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None, num_files: int | None = None) -> None:
    """Replace the Parquet dataset at ``path``."""
    writer = compact_output(df, num_files).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def csv_sink(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Replace the headed CSV dataset at ``path``; values with commas or quotes are
    quoted, so labels such as 'Creative Mobile Technologies, LLC' survive, and
    leading or trailing spaces are kept (Spark's writer trims them by default)."""
    (
        compact_output(df, num_files)
        .write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if missing, optionally at ``location`` (a shared folder)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def replace_table(spark: SparkSession, database: str, name: str) -> str:
    """Ensure ``database`` exists and drop table ``name`` in it (external files are
    kept). Returns the qualified name."""
    ensure_database(spark, database)
    qualified = f"`{database}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    return qualified


def external_parquet_table(spark: SparkSession, database: str, name: str, path: str) -> DataFrame:
    """Register the Parquet files at ``path`` as table ``database.name`` and scan it."""
    replace_table(spark, database, name)
    spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    return spark.table(f"{database}.{name}")


def external_csv_table(spark: SparkSession, database: str, name: str, path: str, schema: T.StructType) -> DataFrame:
    """Register headed CSV at ``path`` as table ``database.name`` with a declared
    schema (never all-string columns) and scan it."""
    replace_table(spark, database, name)
    spark.catalog.createTable(
        f"{database}.{name}",
        path=path,
        source="csv",
        schema=schema,
        header="true",
        quote='"',
        escape='"',
    )
    return spark.table(f"{database}.{name}")


def temp_view_sql(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as a temporary view ``name`` and run ``sql`` against it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def catalog_listing(spark: SparkSession, database: str, tables: list[str] | None = None) -> DataFrame:
    """(table_name, column_name, data_type, position) for the tables of ``database``
    (all permanent tables, or only ``tables``), from catalog metadata only."""
    names = tables or [t.name for t in spark.catalog.listTables(database) if not t.isTemporary]
    rows = []
    for table in names:
        for pos, col in enumerate(spark.catalog.listColumns(f"{database}.{table}"), start=1):
            rows.append((table, col.name, col.dataType, pos))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("data_type", T.StringType(), False),
            T.StructField("position", T.IntegerType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)
