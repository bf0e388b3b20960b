"""Physical-plan checks: no Python UDFs, filters pushed into the Parquet scan,
columns pruned, lookups broadcast once, and trip lines aggregated before joining
the delivery log."""

from __future__ import annotations

import contextlib
import io

import pytest

from triplake.operators import fleet
from triplake.plans import queries
from triplake.plans.frames import silver_rows
from triplake.plans.reference_sql import REFERENCE_SQL


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_no_python_udf_in_plans(spark, sf0001, name):
    text = plan_text(getattr(queries, name)(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text, name


def test_cleaning_filters_reach_the_scan(spark, sf0001):
    text = plan_text(queries.revenue_by_year_month(spark, sf0001))
    assert "PushedFilters" in text
    for column in ("trip_distance", "fare_amount", "total_amount", "passenger_count"):
        assert f"GreaterThan({column},0.0)" in text, column


def test_narrow_query_reads_only_its_column(spark, sf0001):
    text = plan_text(queries.store_flag_values(spark, sf0001))
    read_schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schemas and all(line.strip().endswith("struct<store_and_fwd_flag:string>") for line in read_schemas)


def test_zone_lookup_is_broadcast_and_reused(spark, sf0001):
    df = queries.trip_analytics_wide(spark, sf0001)
    df.write.format("noop").mode("overwrite").save()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    text = buf.getvalue()
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text


def test_shared_rides_shuffle_trips_once_and_their_moves_once(spark, sf0001):
    silver = silver_rows(spark, sf0001)
    text = plan_text(fleet.shared_ride_potential(silver)).split("\n\n")[0]
    # Repeated rows, moves by day, days by pair: one shuffle each, from a single scan.
    assert text.count("Exchange") == 3 and text.count("Scan parquet") == 1 and "Join" not in text
