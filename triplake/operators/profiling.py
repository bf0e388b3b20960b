"""Profiling of raw and cleaned trip rows: counts, distinct values, summaries, sorts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Numeric raw columns summarised by describe_columns (all but file_id and _c0).
RAW_NUMERIC_COLUMNS = [
    "VendorID",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]



def count_where(df: DataFrame, predicate: Column, name: str = "count") -> DataFrame:
    """One row: the number of rows where ``predicate`` is true (NULL counts as false)."""
    return df.agg(F.count_if(predicate).alias(name))


def distinct_values(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct values of ``columns`` (or whole rows); NULL is a value."""
    return (df.select(*columns) if columns else df).distinct()


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Rows per exact value of ``column``; NULL is its own group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def trips_by_hour(raw: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Raw lines per pickup hour (all dates merged); a NULL pickup is its own group."""
    return raw.groupBy(F.hour(ts).alias("pickup_hour")).agg(F.count(F.lit(1)).alias("count"))


def describe_columns(df: DataFrame, columns: Iterable[str] = RAW_NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column, typed.

    One aggregation pass computes all statistics for all columns; the single result
    row is then unpivoted to one row per column. Count includes NaN; NaN compares
    above every number, so it wins max, mean and stddev.
    """
    columns = list(columns)
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("count"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return one.select(F.inline(rows))


def code_domains(gold: DataFrame, columns: Sequence[str] = ("payment_type", "VendorID", "RatecodeID")) -> DataFrame:
    """(code_column, code, trips) for every distinct code of each column, in one scan,
    sorted by column name then code."""
    pairs = F.array(*[F.struct(F.lit(c).alias("code_column"), F.col(c).cast("int").alias("code")) for c in columns])
    return (
        gold.select(F.inline(pairs))
        .groupBy("code_column", "code")
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy("code_column", F.col("code").asc_nulls_first())
    )


def sort_rows(df: DataFrame, keys: Sequence[str | Column], descending: bool = False) -> DataFrame:
    """Global sort: ascending with NULLs first, or descending with NULLs last."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return df.orderBy(*[c.desc_nulls_last() if descending else c.asc_nulls_first() for c in cols])


def top_k(df: DataFrame, metric: str, key: str, k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest ``metric``; ties by ``key`` ascending, NULL last.
    Spark plans this as a per-partition top-k and a final merge, not a full sort."""
    return df.orderBy(F.desc(metric), F.col(key).asc_nulls_last()).limit(k)


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows for inspection (fewer if the table is smaller)."""
    return df.limit(n)
