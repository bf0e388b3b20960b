"""Running totals and row numbers over a whole table in sorted order, without a task that holds it.

Rows are stored in sorted ranges, one for each task. Each range is summed up by itself; the totals of the
ranges before it, one row each, are then added to its rows."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.session import checkpoint_dir

PLACE_BITS = 33  # of monotonically_increasing_id, below the partition's number


def _stored(rows: DataFrame) -> DataFrame:
    """The rows as written to the shared checkpoint folder, so that every reader sees the same ranges."""
    path = f"{checkpoint_dir(rows.sparkSession)}/ranges-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def number_rows(rows: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """The rows with ``name``, their place from 1 in the given order, without gaps. Equal rows get consecutive numbers in
    any order; nothing else depends on how the input is divided."""
    placed = _stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", PLACE_BITS)
    sizes = placed.groupBy(part.alias("_range")).count()
    before = F.coalesce(F.sum("count").over(Window.partitionBy().orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each task that sorted.
    starts = F.broadcast(sizes.select("_range", before.alias("_before")))
    place = F.col("_before") + F.col("_at").bitwiseAND((1 << PLACE_BITS) - 1) + 1
    return placed.join(starts, part == F.col("_range")).select(place.alias(name), *rows.columns)


def running_totals(rows: DataFrame, keys: Sequence[str], order: str, amount: str) -> DataFrame:
    """The rows with ``running``, the sum of ``amount`` over the rows of the same ``keys`` up to this one in ``order``, and
    ``total``, that over all of them. Within the keys, ``order`` has no repeated values. Null keys are a group."""
    placed = _stored(rows.repartitionByRange(*keys, order).withColumn("_range", F.spark_partition_id()))
    sums = placed.groupBy("_range", *keys).agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        F.col("_range").alias("_of"), *(F.col(k).alias(f"_{k}") for k in keys), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"), F.sum("_sum").over(Window.partitionBy(*keys)).alias("total")
    )
    inside = placed.withColumn("_inside", F.sum(amount).over(Window.partitionBy("_range", *keys).orderBy(order)))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], F.col("_range") == F.col("_of"))
    return inside.join(sums, same).select(*rows.columns, (F.col("_before") + F.col("_inside")).alias("running"), "total")
