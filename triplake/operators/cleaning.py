"""Projection, renaming and cleaning of raw trip lines (bronze -> silver)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.schemas import (
    INDEX_COLUMN,
    POSITIVE_MEASURES,
    SILVER_COLUMNS,
    SILVER_RENAMES,
    SILVER_SOURCE_COLUMNS,
)


def drop_index_column(df: DataFrame, name: str = INDEX_COLUMN) -> DataFrame:
    """Remove the exporter's index column; a no-op when it is absent."""
    return df.drop(name)


def project_columns(df: DataFrame, columns: Iterable[str] = SILVER_SOURCE_COLUMNS) -> DataFrame:
    """Keep ``columns`` in that order; a missing column is an analysis error."""
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = SILVER_RENAMES) -> DataFrame:
    """Rename columns by ``mapping`` (old -> new)."""
    return df.withColumnsRenamed(dict(mapping))


def _positive_sql(columns: Iterable[str]) -> str:
    return " AND ".join(f"`{c}` > 0" for c in columns)


def _complete_sql(types: dict, columns: Iterable[str]) -> str:
    terms = []
    for c in columns:
        terms.append(f"`{c}` IS NOT NULL")
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            terms.append(f"NOT isnan(`{c}`)")
    return " AND ".join(terms)


def positive_condition(columns: Iterable[str] = POSITIVE_MEASURES) -> Column:
    """All ``columns`` strictly greater than 0 (NaN compares above every number).
    Built as one SQL expression (one call instead of one per comparison)."""
    return F.expr(_positive_sql(columns))


def filter_positive(df: DataFrame, columns: Iterable[str] = POSITIVE_MEASURES) -> DataFrame:
    """Keep rows whose ``columns`` are all strictly positive. The comparisons reach
    the Parquet scan as pushed filters."""
    return df.filter(positive_condition(columns))


def drop_incomplete(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with NULL, or NaN in a floating column, in any of ``columns``."""
    return df.dropna(how="any", subset=list(columns) if columns is not None else None)


def complete_condition(df: DataFrame, columns: Iterable[str]) -> Column:
    """True when none of ``columns`` is NULL or (for floating columns) NaN."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return F.expr(_complete_sql(types, columns))


def filter_anomalies(df: DataFrame) -> DataFrame:
    """Lines that look like refunds: distance <= 0 and fare < 0 and total < 0.
    NULL or NaN in any of the three excludes a line. Not the complement of cleaning."""
    return df.filter(
        (F.col("trip_distance") <= 0) & (F.col("fare_amount") < 0) & (F.col("total_amount") < 0)
    )


def to_silver(raw: DataFrame) -> DataFrame:
    """Clean raw (or bronze) trip lines into silver rows.

    Keeps the twelve trip columns, renames timestamps and zone IDs, and keeps a row
    only when distance, fare, total and passengers are all > 0 and none of the twelve
    values is NULL or NaN. Values are not changed; repeated lines stay.
    """
    # One projection and one filter: the comparisons still reach the Parquet scan as
    # pushed filters, and the NULL/NaN checks equal dropping incomplete rows.
    projected = raw.selectExpr(*[f"`{c}` AS `{SILVER_RENAMES.get(c, c)}`" for c in SILVER_SOURCE_COLUMNS])
    types = dict((f.name, f.dataType) for f in projected.schema.fields)
    return projected.filter(
        F.expr(_positive_sql(POSITIVE_MEASURES) + " AND " + _complete_sql(types, SILVER_COLUMNS))
    )


def silver_keep_condition(raw: DataFrame) -> Column:
    """Condition on raw column names that is true exactly for lines silver keeps."""
    types = dict((f.name, f.dataType) for f in raw.schema.fields)
    keep = _positive_sql(POSITIVE_MEASURES) + " AND " + _complete_sql(types, SILVER_SOURCE_COLUMNS)
    return F.expr(f"coalesce({keep}, false)")


def rejection_reasons(raw: DataFrame) -> Column:
    """Array of every failing cleaning check of a raw line, in a fixed order:
    ``missing_<silver name>`` for each of the twelve columns that is NULL or NaN
    (silver order), then ``not_positive_<name>`` for each measure that is a number
    <= 0. Empty exactly for lines silver keeps."""
    types = dict((f.name, f.dataType) for f in raw.schema.fields)
    checks = []
    for source in SILVER_SOURCE_COLUMNS:
        c = F.col(source)
        missing = c.isNull()
        if isinstance(types[source], (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        checks.append(F.when(missing, F.lit("missing_" + SILVER_RENAMES.get(source, source))))
    for measure in POSITIVE_MEASURES:
        c = F.col(measure)
        checks.append(F.when(c <= F.lit(0), F.lit("not_positive_" + measure)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def silver_with_file(lines: DataFrame) -> DataFrame:
    """Silver rows (as silver cleaning defines them) keeping each line's file_id."""
    kept = lines.filter(silver_keep_condition(lines))
    return kept.select("file_id", *[F.col(c).alias(SILVER_RENAMES.get(c, c)) for c in SILVER_SOURCE_COLUMNS])
