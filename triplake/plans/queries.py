"""Read-only jobs: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw tables ``trip_records``, ``trip_files``
and ``taxi_zones`` as Parquet. Each function returns a lazy DataFrame; nothing is
written. Jobs that store layers or register tables are in :mod:`triplake.plans.pipeline`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.operators import analytics, approx, audits, dimensional, fleet, graph, models, profiling, quality, reports
from triplake.operators.cleaning import filter_anomalies, rename_columns, silver_with_file, to_silver
from triplake.plans.frames import bronze_rows, gold_rows, raw_lines, silver_rows, wide_rows
from triplake.plans.pipeline import DIMENSIONS
from triplake.sources.tables import read_file_uploads, read_taxi_zones, read_trip_files, read_trip_records

# ---- raw-line profiles -------------------------------------------------------


def raw_anomaly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that look like refunds (distance <= 0, fare < 0, total < 0)."""
    return filter_anomalies(raw_lines(spark, data_dir))


def nonpositive_distance_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of raw lines with trip distance zero or negative."""
    return profiling.count_where(raw_lines(spark, data_dir), F.col("trip_distance") <= 0, "nonpositive_distance")


def trips_by_hour_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines per pickup hour, before cleaning (NULL hour is a group)."""
    return profiling.trips_by_hour(raw_lines(spark, data_dir))


def describe_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of every numeric raw trip column."""
    return profiling.describe_columns(raw_lines(spark, data_dir))


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five quality rules counted on renamed, uncleaned lines (never fails)."""
    return quality.quality_report(rename_columns(raw_lines(spark, data_dir)))


def store_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw store-and-forward flag texts with their line counts."""
    return profiling.value_counts(raw_lines(spark, data_dir), "store_and_fwd_flag", "lines")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A handful of bronze rows for inspection."""
    return profiling.preview_rows(bronze_rows(spark, data_dir), n)


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines occurring more than once with every column equal, and how often."""
    return analytics.duplicate_line_report(raw_lines(spark, data_dir))


# ---- deliveries ----------------------------------------------------------------


# ---- silver and gold profiles -------------------------------------------------


def orphan_location_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips per trip end and zone ID missing from the lookup."""
    return analytics.orphan_location_trips(silver_rows(spark, data_dir), read_taxi_zones(spark, data_dir))


def location_ids_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct zone IDs used at either end of any gold trip."""
    return dimensional.location_ids_used(gold_rows(spark, data_dir))


def code_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payment, vendor and rate codes in gold with trip counts."""
    return profiling.code_domains(gold_rows(spark, data_dir))


def negative_duration_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor, trips ending before they start, their share and the minimum."""
    return analytics.negative_duration_by_vendor(gold_rows(spark, data_dir))


def revenue_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per (year, month) of pickup."""
    return analytics.revenue_by_year_month(gold_rows(spark, data_dir))


def hourly_demand_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, passengers and revenue per pickup zone and hour."""
    return analytics.hourly_demand_by_zone(gold_rows(spark, data_dir))


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date: trips, revenue, mean distance and duration."""
    return analytics.daily_trip_summary(gold_rows(spark, data_dir))


def fare_efficiency_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare per unit distance by pickup hour (ratio of sums)."""
    return analytics.fare_efficiency_by_hour(gold_rows(spark, data_dir))


def passenger_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per integer passenger count and their share."""
    return analytics.passenger_count_distribution(gold_rows(spark, data_dir))


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean duration per directed zone pair."""
    return analytics.zone_pair_flows(gold_rows(spark, data_dir))


def airport_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month, the number and share of airport trips."""
    return analytics.airport_trip_share(gold_rows(spark, data_dir), read_taxi_zones(spark, data_dir))


def trip_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per five-minute duration bucket."""
    return analytics.trip_duration_histogram(gold_rows(spark, data_dir))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean passengers per weekday and hour."""
    return analytics.weekday_hour_demand(gold_rows(spark, data_dir))


def monthly_zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the ten busiest pickup zone IDs with ranks."""
    return analytics.monthly_zone_rank(gold_rows(spark, data_dir))


def month_over_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue against the previous calendar month."""
    return analytics.month_over_month_revenue(gold_rows(spark, data_dir))


def month_to_date_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with the running month-to-date total."""
    return analytics.month_to_date_revenue(gold_rows(spark, data_dir))


# ---- star schema (lazy) ---------------------------------------------------------


def dim_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment dimension built from gold."""
    return dimensional.dim_payment(gold_rows(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension built from gold pickups."""
    return dimensional.dim_date(gold_rows(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension: lookup zones used by gold trips."""
    return dimensional.dim_location(gold_rows(spark, data_dir), read_taxi_zones(spark, data_dir))


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor dimension built from gold."""
    return dimensional.dim_vendor(gold_rows(spark, data_dir))


def dim_ratecode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-code dimension built from gold."""
    return dimensional.dim_ratecode(gold_rows(spark, data_dir))


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip fact built from gold."""
    return dimensional.fact_trips(gold_rows(spark, data_dir))


def trip_analytics_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide table: each fact row labelled with date parts, zones and code names.

    Computed in one pass over gold: every key of the fact is in its dimension by
    construction, so labelling in place equals joining the five dimensions built
    from the same gold (the stored star build does those joins, and the tests check
    that both give the same rows)."""
    return wide_rows(spark, data_dir)


def dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness and NULL checks of the lookup ID and every dimension key."""
    gold = gold_rows(spark, data_dir)
    zones = read_taxi_zones(spark, data_dir)
    built = dimensional.star_dimensions(gold, zones)
    return analytics.dimension_key_check(
        {"taxi_zones": (zones, "LocationID"), **{name: (dim, DIMENSIONS[name][1]) for name, dim in built.items()}}
    )


# ---- reports over the wide rows --------------------------------------------------


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted revenue per month number, years merged."""
    return reports.revenue_by_month(wide_rows(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five pickup zone names with the most trips."""
    return reports.top_pickup_zones(wide_rows(spark, data_dir))


def revenue_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted revenue per payment label, highest first."""
    return reports.revenue_by_payment(wide_rows(spark, data_dir))


def avg_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip distance, two decimals."""
    return reports.avg_trip_distance(wide_rows(spark, data_dir))


def avg_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip duration as text ending in MINS."""
    return reports.avg_trip_duration(wide_rows(spark, data_dir))


def revenue_by_borough_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted revenue per directed borough pair."""
    return reports.revenue_by_borough_pair(wide_rows(spark, data_dir))


def avg_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean passenger count over trips with passengers."""
    return reports.avg_passenger_count(wide_rows(spark, data_dir))


def high_demand_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five pickup zones by trips."""
    return reports.high_demand_zones(wide_rows(spark, data_dir))


def fare_per_distance_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five pickup zones by fare per unit distance (ratio of sums)."""
    return reports.fare_per_distance_by_zone(wide_rows(spark, data_dir))


def avg_fare_per_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-trip fare per unit distance."""
    return reports.avg_fare_per_distance(wide_rows(spark, data_dir))


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten reports stacked, computed from one aggregation pass."""
    return reports.report_suite(wide_rows(spark, data_dir))


def revenue_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per vendor name."""
    return analytics.revenue_by_vendor(wide_rows(spark, data_dir))


def revenue_by_ratecode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per rate-code label."""
    return analytics.revenue_by_ratecode(wide_rows(spark, data_dir))


def payment_mix_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip counts pivoted by pickup borough and payment label."""
    return analytics.payment_mix_by_borough(wide_rows(spark, data_dir))


def borough_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per pickup borough and its share of the total."""
    return analytics.borough_revenue_share(wide_rows(spark, data_dir))


def revenue_rollup_borough_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and trips per borough and zone with subtotals and a grand total."""
    return analytics.revenue_rollup_borough_zone(wide_rows(spark, data_dir))


# ---- approximate statistics, graph and models ------------------------------------


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of distance, fare, total and duration over gold."""
    return approx.approx_trip_quantiles(gold_rows(spark, data_dir))


def approx_distinct_zone_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct zone pairs per pickup month."""
    return approx.approx_distinct_zone_pairs(gold_rows(spark, data_dir))


def approx_median_duration_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median duration per pickup zone ID."""
    return approx.approx_median_duration_by_zone(gold_rows(spark, data_dir))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary score of a damped random walk along trips, per zone."""
    return graph.zone_flow_rank(gold_rows(spark, data_dir))


def fare_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of a fare model against a constant baseline."""
    return models.fare_amount_model(gold_rows(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of a trip-duration model against a constant baseline."""
    return models.trip_duration_model(gold_rows(spark, data_dir))


def zone_hour_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickups per zone forecast for the next two weeks."""
    return models.zone_hour_demand_forecast(gold_rows(spark, data_dir))


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones clustered by their hourly demand profile."""
    return models.zone_demand_clusters(gold_rows(spark, data_dir))


def tip_rate_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips as a share of fares per payment label and pickup borough."""
    return analytics.tip_rate_by_payment(read_trip_records(spark, data_dir), read_taxi_zones(spark, data_dir))


def demand_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the hourly zone demand forecast against a naive forecast."""
    return models.forecast_backtest(gold_rows(spark, data_dir))


# ---- deliveries and fleet ------------------------------------------------------


# ---- fleet and limits ----------------------------------------------------------


def congestion_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup borough and hour, how much longer a mile takes than in the fastest hour."""
    return fleet.congestion_delay_by_hour(gold_rows(spark, data_dir), read_taxi_zones(spark, data_dir))


def stuck_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup times that suspiciously many raw lines share."""
    return audits.stuck_clock_times(raw_lines(spark, data_dir))


def column_outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of every numeric raw column and the lines far outside them."""
    return audits.column_outlier_profile(raw_lines(spark, data_dir))
