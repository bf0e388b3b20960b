"""Per-operator jobs compared with their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import compare_with_sql, duck
from triplake.plans import operator_jobs, queries, stored_jobs
from triplake.plans.reference_sql import OPERATOR_REFERENCE_SQL

# Names that run the same job as a query registered under another name.
SAME_JOB = {
    "filter_anomalies": queries.raw_anomaly_rows,
    "trips_by_hour": queries.trips_by_hour_raw,
    "bronze_layer": stored_jobs.bronze_ingest,
    "silver_layer": stored_jobs.silver_clean,
    "quality_gate": stored_jobs.silver_quality_gate,
    "gold_layer": stored_jobs.gold_enrich,
    "row_count_audit": stored_jobs.stage_row_counts,
}


@pytest.mark.parametrize("name", sorted(OPERATOR_REFERENCE_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_operator_job_matches_reference_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    job = SAME_JOB.get(name) or getattr(operator_jobs, name)
    compare_with_sql(job(spark, data_dir), duck(data_dir), OPERATOR_REFERENCE_SQL[name])
