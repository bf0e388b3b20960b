"""Approximate statistics with stated error bounds, as mergeable sketches.

Quantiles over all rows use KLL sketches, which can be merged in steps. Medians per group
use Spark's ``percentile_approx``: with ``accuracy`` A the returned value is an input value
whose rank is within n / A of the target. Distinct counts use HyperLogLog++. All are
partial aggregates, so a hot group is summarised on every partition before the
shuffle and never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error 1 / QUANTILE_ACCURACY: 0.1% keeps well inside a 1% bound, with small summaries to merge.
QUANTILE_ACCURACY = 1_000

# KLL sketches of this size have a rank error of about 0.1%.
SKETCH_SIZE = 4_096
MERGES = 512


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = (0.5, 0.9, 0.99),
    sketch_size: int = SKETCH_SIZE,
    merges: int = MERGES,
) -> DataFrame:
    """(column_name, q, value) for each column and probability, in one pass. A column without
    values gives NULL.

    The sketches of all scan tasks are merged in ``merges`` tasks first, so the last task merges
    that many, however large the input is."""
    values = df.select(F.pmod(F.spark_partition_id(), F.lit(merges)).alias("part"), *[F.col(c).cast("double").alias(c) for c in columns])
    parts = values.groupBy("part").agg(
        *[F.kll_sketch_agg_double(c, sketch_size).alias(f"s_{c}") for c in columns], *[F.count(c).alias(f"n_{c}") for c in columns]
    )
    one = parts.agg(*[F.kll_merge_agg_double(f"s_{c}").alias(f"s_{c}") for c in columns], *[F.sum(f"n_{c}").alias(f"n_{c}") for c in columns])
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(q).cast("double").alias("q"),
                F.when(F.col(f"n_{c}") > 0, F.kll_sketch_get_quantile_double(f"s_{c}", F.lit(float(q)))).alias("value"),
            )
            for c in columns
            for q in probabilities
        ]
    )
    return one.select(F.inline(rows))


def approx_trip_quantiles(gold: DataFrame) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99 of distance, fare, total and duration over gold."""
    return approx_quantiles(gold, ["trip_distance", "fare_amount", "total_amount", "trip_duration"])


def approx_distinct_zone_pairs(gold: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (pickup, drop-off) zone pairs per (year, month) of pickup."""
    pair = F.struct("pickup_location_id", "dropoff_location_id")
    return gold.groupBy(F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")).agg(
        F.approx_count_distinct(pair, rsd).alias("distinct_pairs")
    )


def approx_median_duration_by_zone(gold: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact trips and approximate median duration per pickup zone ID."""
    return gold.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("trip_duration", 0.5, accuracy).cast("int").alias("median_duration"),
    )
