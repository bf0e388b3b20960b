"""Every read-only query against its reference SQL in DuckDB, on two inputs: the
sf0.01 tables and the small table copy with nulls, repeated rows and keys."""

from __future__ import annotations

import pytest

from tests.compare import compare_with_sql, duck
from triplake.plans import queries
from triplake.plans.reference_sql import REFERENCE_SQL

ORDERED = {"revenue_by_month", "revenue_by_payment", "revenue_by_borough_pair", "revenue_by_year_month",
           "revenue_by_vendor", "revenue_by_ratecode", "dim_payment", "dim_vendor", "dim_ratecode",
           "code_domains", "top_pickup_zones", "high_demand_zones", "fare_per_distance_by_zone"}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    df = getattr(queries, name)(spark, data_dir)
    compare_with_sql(df, duck(data_dir), REFERENCE_SQL[name], ordered=name in ORDERED)
