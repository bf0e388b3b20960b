"""The ten business reports over the wide trip table, and the stacked report suite.

Every report is defined once, as grouping keys plus a finishing step over a shared
set of additive measures (sums and counts). A single report aggregates the wide
rows by its own keys; the suite computes the measures for all report groupings in
one pass with GROUPING SETS (one scan, partial aggregation on every partition and
one shuffle of small partial results) and finishes each report from its slice.
Revenue is summed as exact decimals and formatted last; ordering uses the number.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions.expressions import format_amount, half_up_mean, unit_suffix
from triplake.session import cut_lineage

# Additive measures every report is finished from, as SQL aggregate expressions.
MEASURE_SQL = {
    "rows": "count(1)",
    "revenue_cents": "sum(try_cast(round(total_amount * 100) AS BIGINT))",
    "zone_trips": "count(pickup_zone)",
    "distance_sum": "sum(trip_distance)",
    "distance_n": "count(trip_distance)",
    "duration_sum": "sum(trip_duration)",
    "duration_n": "count(trip_duration)",
    "passenger_sum": "sum(CASE WHEN passenger_count > 0 THEN passenger_count END)",
    "passenger_n": "count_if(passenger_count > 0)",
    "fare_on_distance": "sum(CASE WHEN trip_distance > 0 THEN fare_amount END)",
    "distance_on_distance": "sum(CASE WHEN trip_distance > 0 THEN trip_distance END)",
    "ratio_sum": "sum(CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END)",
    "ratio_n": "count_if(trip_distance > 0)",
}


def measures() -> dict[str, Column]:
    """Additive measures every report is finished from, by name."""
    return {name: F.expr(sql) for name, sql in MEASURE_SQL.items()}


def _measures() -> list[Column]:
    return [expr.alias(name) for name, expr in measures().items()]


def _with_revenue(m: DataFrame) -> DataFrame:
    """Exact revenue as a decimal from the summed cents."""
    return m.withColumn("revenue", (F.col("revenue_cents").cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)"))


@dataclass(frozen=True)
class Report:
    """A report: grouping keys (empty for one-row reports), a finishing step from the
    measures to the report's columns, and the value column used by the suite."""

    keys: tuple[str, ...]
    finish: Callable[[DataFrame], DataFrame]
    value: str

    def run(self, wide: DataFrame) -> DataFrame:
        grouped = wide.groupBy(*self.keys).agg(*_measures()) if self.keys else wide.agg(*_measures())
        return self.finish(grouped)


def _revenue_rows(keys: tuple[str, ...], order: Callable[[], list[Column]]) -> Callable[[DataFrame], DataFrame]:
    def finish(m: DataFrame) -> DataFrame:
        m = _with_revenue(m)
        ordered = m.orderBy(*order())
        return ordered.select(*keys, format_amount("revenue").alias("revenue"))

    return finish


def _top_zones(k: int) -> Callable[[DataFrame], DataFrame]:
    def finish(m: DataFrame) -> DataFrame:
        return (
            m.select("pickup_zone", F.col("zone_trips").alias("count"))
            .orderBy(F.desc("count"), F.col("pickup_zone").asc_nulls_last())
            .limit(k)
        )

    return finish


def _fare_per_distance_top(k: int) -> Callable[[DataFrame], DataFrame]:
    def finish(m: DataFrame) -> DataFrame:
        return (
            m.filter(F.col("ratio_n") > 0)
            .select("pickup_zone", F.round(F.col("fare_on_distance") / F.col("distance_on_distance"), 2).alias("fare_per_distance"))
            .orderBy(F.desc("fare_per_distance"), F.col("pickup_zone").asc_nulls_last())
            .limit(k)
        )

    return finish


def _global(value: Callable[[], Column], name: str) -> Callable[[DataFrame], DataFrame]:
    # A global aggregate over the (at most one) measure row always yields one row,
    # NULL when there were no input rows.
    def finish(m: DataFrame) -> DataFrame:
        return m.agg(F.first(value(), ignorenulls=True).alias(name))

    return finish


REPORTS: dict[str, Report] = {
    # Formatted revenue per calendar month number (years merged), in month order.
    "revenue_by_month": Report(("month",), _revenue_rows(("month",), lambda: [F.col("month").asc_nulls_first()]), "revenue"),
    # Five pickup zone names with the most trips; the NULL zone counts 0.
    "top_pickup_zones": Report(("pickup_zone",), _top_zones(5), "count"),
    # Formatted revenue per payment label, highest numeric sum first.
    "revenue_by_payment": Report(
        ("payment_type",),
        _revenue_rows(("payment_type",), lambda: [F.desc("revenue"), F.col("payment_type").asc_nulls_last()]),
        "revenue",
    ),
    # Mean distance, rounded half up to two decimals.
    "avg_trip_distance": Report(
        (), _global(lambda: F.round(F.col("distance_sum") / F.col("distance_n"), 2), "avg_trip_distance"), "avg_trip_distance"
    ),
    # Exact mean duration, two decimals, as text ending in ' MINS'.
    "avg_trip_duration": Report(
        (),
        _global(lambda: unit_suffix(half_up_mean("duration_sum", "duration_n"), " MINS"), "avg_trip_duration"),
        "avg_trip_duration",
    ),
    # Formatted revenue per directed borough pair, highest first, NULLs last on ties.
    "revenue_by_borough_pair": Report(
        ("pickup_borough", "dropoff_borough"),
        _revenue_rows(
            ("pickup_borough", "dropoff_borough"),
            lambda: [F.desc("revenue"), F.col("pickup_borough").asc_nulls_last(), F.col("dropoff_borough").asc_nulls_last()],
        ),
        "revenue",
    ),
    # Exact mean passengers over trips with at least one passenger, two decimals.
    "avg_passenger_count": Report(
        (), _global(lambda: half_up_mean("passenger_sum", "passenger_n"), "avg_passenger_count"), "avg_passenger_count"
    ),
    # Same as top_pickup_zones: demand counted as trips, not passengers.
    "high_demand_zones": Report(("pickup_zone",), _top_zones(5), "count"),
    # Top five zones by rounded sum(fare) / sum(distance) over positive distances.
    "fare_per_distance_by_zone": Report(("pickup_zone",), _fare_per_distance_top(5), "fare_per_distance"),
    # Mean of per-trip fare / distance over positive distances, two decimals, per
    # input distance unit (no unit conversion despite the column name).
    "avg_fare_per_distance": Report(
        (), _global(lambda: F.round(F.col("ratio_sum") / F.col("ratio_n"), 2), "avg_fare_per_kilometer"), "avg_fare_per_kilometer"
    ),
}


def revenue_by_month(wide: DataFrame) -> DataFrame:
    return REPORTS["revenue_by_month"].run(wide)


def top_pickup_zones(wide: DataFrame) -> DataFrame:
    return REPORTS["top_pickup_zones"].run(wide)


def high_demand_zones(wide: DataFrame) -> DataFrame:
    return REPORTS["high_demand_zones"].run(wide)


def revenue_by_payment(wide: DataFrame) -> DataFrame:
    return REPORTS["revenue_by_payment"].run(wide)


def avg_trip_distance(wide: DataFrame) -> DataFrame:
    return REPORTS["avg_trip_distance"].run(wide)


def avg_trip_duration(wide: DataFrame) -> DataFrame:
    return REPORTS["avg_trip_duration"].run(wide)


def revenue_by_borough_pair(wide: DataFrame) -> DataFrame:
    return REPORTS["revenue_by_borough_pair"].run(wide)


def avg_passenger_count(wide: DataFrame) -> DataFrame:
    return REPORTS["avg_passenger_count"].run(wide)


def fare_per_distance_by_zone(wide: DataFrame) -> DataFrame:
    return REPORTS["fare_per_distance_by_zone"].run(wide)


def avg_fare_per_distance(wide: DataFrame) -> DataFrame:
    return REPORTS["avg_fare_per_distance"].run(wide)


def _text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("NULL"))


def _groupings() -> tuple[list[tuple[str, ...]], list[str]]:
    """The reports' distinct grouping keys, and all of their columns."""
    groupings = list(dict.fromkeys(report.keys for report in REPORTS.values()))
    return groupings, sorted({k for g in groupings for k in g})


def report_measures(wide: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The measures that all reports are finished from, in one pass: a row for each group of each grouping (told apart by
    ``_gid``), kept apart by the columns of ``by`` if given. Measures of disjoint sets of trips add up."""
    groupings, keys = _groupings()
    return wide.groupingSets([[*by, *g] for g in groupings], *by, *keys).agg(*_measures(), F.grouping_id(*by, *keys).alias("_gid"))


def add_measures(parts: DataFrame) -> DataFrame:
    """The measures of several sets of trips, added up to those of all of them."""
    _, keys = _groupings()
    return parts.groupBy("_gid", *keys).agg(*(F.sum(name).alias(name) for name in MEASURE_SQL))


def finish_reports(grouped: DataFrame) -> DataFrame:
    """The ten reports, stacked, from the (stored) measures of :func:`report_measures`."""
    _, keys = _groupings()
    parts = []
    for name, report in REPORTS.items():
        gid = sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in report.keys)
        out = report.finish(grouped.filter(F.col("_gid") == gid).drop("_gid"))
        label = F.concat_ws(" -> ", *[_text(c) for c in report.keys]) if report.keys else F.lit("")
        parts.append(
            out.select(F.lit(name).alias("report"), label.alias("label"), F.col(report.value).cast("string").alias("value"))
        )
    return reduce(DataFrame.unionByName, parts)


def report_suite(wide: DataFrame) -> DataFrame:
    """All ten reports stacked as (report, label, value) text rows, from one pass.

    ``label`` is the group value(s) as text, joined by ' -> ' for the borough pair,
    'NULL' for a NULL group and '' for one-row reports; ``value`` is the report's
    measure exactly as that report gives it.
    """
    # The grouped measures hold one row per group (months, zones, labels, borough
    # pairs), so they are stored once; otherwise each report's grouping filter is
    # pushed into the aggregation and the pass would run once per report.
    return finish_reports(cut_lineage(report_measures(wide)))
