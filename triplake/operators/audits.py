"""Checks of raw trip lines that help to choose cleaning limits and to claim money back."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.operators.profiling import RAW_NUMERIC_COLUMNS
from triplake.operators.ranges import running_totals

AMOUNTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "congestion_surcharge")
TIME_BUCKETS = 1 << 20


def with_total_difference(lines: DataFrame, total: str = "total_amount", amounts: Iterable[str] = AMOUNTS) -> DataFrame:
    """Lines with ``difference`` (total minus the sum of the amounts, to the cent) and ``verdict``: 'match', 'over' (the total is
    higher), 'under', or 'unknown' where a value is NULL, NaN or infinite."""
    rest = sum((F.col(a) for a in amounts), F.lit(0.0))
    difference = F.round(F.col(total) - rest, 2).try_cast("decimal(18,2)")
    verdict = F.when(F.col("difference").isNull(), "unknown").when(F.col("difference") == 0, "match").when(F.col("difference") > 0, "over").otherwise("under")
    return lines.withColumn("difference", difference).withColumn("verdict", verdict)


def total_amount_audit(judged: DataFrame) -> DataFrame:
    """Lines and the sum of their differences per vendor and verdict of :func:`with_total_difference`."""
    return judged.groupBy("VendorID", "verdict").agg(F.count(F.lit(1)).alias("lines"), F.sum("difference").cast("decimal(18,2)").alias("difference"))


def stuck_clock_times(lines: DataFrame, time: str = "tpep_pickup_datetime", share: float = 0.00005) -> DataFrame:
    """Times that at least ``share`` of all lines with a time have in common, with their number of lines.

    Times are too many to count one by one. They are first counted in hash buckets, whose number is fixed; a time
    shared so often makes its bucket just as full, so only times in full buckets (at most 1 / ``share``) are then
    counted exactly."""
    times = lines.filter(F.col(time).isNotNull()).select(F.col(time).alias("pickup_datetime"), F.pmod(F.xxhash64(time), F.lit(TIME_BUCKETS)).alias("bucket"))
    buckets = times.groupBy("bucket").count()
    total = F.sum("count").over(Window.partitionBy())  # as many rows as buckets
    full = buckets.withColumn("total", total).filter(F.col("count") >= share * F.col("total")).drop("count")
    counted = times.join(F.broadcast(full), "bucket").groupBy("pickup_datetime").agg(F.count(F.lit(1)).alias("lines"), F.first("total").alias("total"))
    return counted.filter(F.col("lines") >= share * F.col("total")).drop("total")


def column_outlier_profile(lines: DataFrame, columns: Iterable[str] = RAW_NUMERIC_COLUMNS, reach: float = 1.5) -> DataFrame:
    """Exact quartiles of each column and how many values lie more than ``reach`` times their distance outside them.

    Equal values are counted first, so what is sorted (in ranges, see ``running_totals``) grows with the distinct
    values. NULL and NaN are left out, infinities count; with an infinite quartile the outliers are unknown."""
    columns = list(columns)
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns))
    counts = lines.select(F.inline(pairs)).filter(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("lines"))
    ranked = running_totals(counts, ["column_name"], "value", "lines")
    quartiles = {name: F.min(F.when(4 * F.col("running") >= quarter * F.col("total"), F.col("value"))).alias(name) for quarter, name in enumerate(("q1", "median", "q3"), 1)}
    found = ranked.groupBy("column_name").agg(F.max("total").alias("values_used"), *quartiles.values())
    distance = reach * (F.col("q3") - F.col("q1"))
    finite = (F.abs("q1") < float("inf")) & (F.abs("q3") < float("inf")) & (F.abs("median") < float("inf"))
    outside = {"low_outliers": F.col("value") < F.col("q1") - distance, "high_outliers": F.col("value") > F.col("q3") + distance}
    far = counts.join(F.broadcast(found), "column_name").groupBy("column_name").agg(  # one row for each column
        *(F.sum(F.when(finite, F.when(is_out, F.col("lines")).otherwise(0))).alias(name) for name, is_out in outside.items())
    )
    names = lines.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(found, "column_name", "left").join(far, "column_name", "left").select(
        "column_name", F.coalesce("values_used", F.lit(0)).cast("long").alias("values_used"), *quartiles, *outside
    )
