"""Jobs that store layers or tables, compared with their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import compare_with_sql, duck
from triplake.plans import stored_jobs
from triplake.plans.reference_sql import STORED_REFERENCE_SQL


@pytest.mark.parametrize("name", sorted(STORED_REFERENCE_SQL))
def test_stored_job_matches_reference_sql(spark, odd, name):
    df = getattr(stored_jobs, name)(spark, odd)
    compare_with_sql(df, duck(odd), STORED_REFERENCE_SQL[name])
