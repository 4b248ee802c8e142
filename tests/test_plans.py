"""Physical plans: everything stays in the JVM, filters reach the scan, scans read only needed columns."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from healthloom.plans import jobs, reports
from healthloom.sources import raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.immunization_monthly_aggregate, jobs.immunization_status_refresh,
                                 jobs.location_dimension_refresh, reports.coverage_summary, jobs.cebs_observations])
def test_no_python_evaluation(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_watermark_cutoff_is_pushed_to_the_scan(spark, data_root):
    rows = raw.incremental_rows(raw.read_raw(spark, os.path.join(data_root, "sf0.001"), "observation"),
                                dt.datetime(2025, 12, 15))
    plan = _plan(rows)
    assert "PushedFilters" in plan and "_airbyte_extracted_at" in plan.split("PushedFilters")[1][:300]


def test_current_versions_read_only_needed_columns(spark, data_root):
    current = raw.current_resources(raw.read_raw(spark, os.path.join(data_root, "sf0.001"), "patient"))
    schema = _plan(current).split("ReadSchema:")[1][:200]
    assert "_airbyte_meta" not in schema and "resource" in schema
