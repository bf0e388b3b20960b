"""Data-quality rules on trip rows: a report of violation counts and a gate that fails.

All five rules are counted in one aggregation pass (one scan, partial aggregation on
every partition), and the gate collects a single row of counts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five rules, in reporting order: (rule name, column, kind).
QUALITY_RULES = [
    ("not_null_VendorID", "VendorID", "not_null"),
    ("not_null_pickup_datetime", "pickup_datetime", "not_null"),
    ("non_negative_trip_distance", "trip_distance", "non_negative"),
    ("non_negative_fare_amount", "fare_amount", "non_negative"),
    ("positive_passenger_count", "passenger_count", "positive"),
]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rule", T.StringType(), False),
        T.StructField("violations", T.LongType(), False),
        T.StructField("passed", T.BooleanType(), False),
    ]
)


def _violation(column: str, kind: str) -> Column:
    c = F.col(column)
    if kind == "not_null":
        return c.isNull()
    if kind == "non_negative":
        return c < F.lit(0)
    if kind == "positive":
        return c <= F.lit(0)
    raise ValueError(f"unknown rule kind {kind!r}")


def check_not_null(df: DataFrame, columns: Iterable[str] = ("VendorID", "pickup_datetime")) -> DataFrame:
    """NULL count per column, as (rule, violations) rows."""
    return _report(df, [(f"not_null_{c}", c, "not_null") for c in columns])


def check_non_negative(
    df: DataFrame, columns: Iterable[str] = ("trip_distance", "fare_amount")
) -> DataFrame:
    """Count of values below 0 per column; zero, NULL and NaN pass."""
    return _report(df, [(f"non_negative_{c}", c, "non_negative") for c in columns])


def check_positive(df: DataFrame, column: str = "passenger_count") -> DataFrame:
    """Count of values <= 0; NULL and NaN pass."""
    return _report(df, [(f"positive_{column}", column, "positive")])


def _report(df: DataFrame, rules) -> DataFrame:
    counts = df.agg(
        *[F.count_if(_violation(col, kind)).alias(f"c{i}") for i, (_, col, kind) in enumerate(rules)]
    )
    stacked = ", ".join(f"'{name}', c{i}" for i, (name, _, _) in enumerate(rules))
    return counts.selectExpr(f"stack({len(rules)}, {stacked}) AS (rule, violations)").withColumn(
        "passed", F.col("violations") == F.lit(0)
    )


def quality_report(df: DataFrame) -> DataFrame:
    """Violation counts of the five rules on silver-named rows, one row per rule.
    Never fails; use :func:`enforce_quality` to fail a run."""
    return _report(df, QUALITY_RULES)


class QualityGateError(ValueError):
    """Raised when a quality rule has violations."""


def enforce_quality(df: DataFrame) -> DataFrame:
    """Count the five rules in one pass and raise :class:`QualityGateError` naming the
    first failing rule (in rule order) and its count. Returns the report as a small
    DataFrame built from the collected counts (five rows)."""
    row = quality_report(df).collect()
    counts = {r["rule"]: int(r["violations"]) for r in row}
    for name, _, _ in QUALITY_RULES:
        if counts[name] > 0:
            raise QualityGateError(f"quality rule {name} failed with {counts[name]} violations")
    spark = df.sparkSession
    return spark.createDataFrame(
        [(name, counts[name], counts[name] == 0) for name, _, _ in QUALITY_RULES], REPORT_SCHEMA
    )
