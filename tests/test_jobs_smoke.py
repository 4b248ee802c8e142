"""Every job, report and check runs over the smallest landed data set."""

from __future__ import annotations

import os

import pytest

from healthloom.plans import jobs, quality, reports

JOBS = [
    (jobs, "resource_scan_latest"), (jobs, "location_dimension_refresh"), (jobs, "workforce_dimension_refresh"),
    (jobs, "client_dimension_refresh"), (jobs, "program_facts_incremental_load"), (jobs, "code_catalogue_refresh"),
    (jobs, "supply_surveillance_refresh"), (jobs, "cebs_observations"), (jobs, "immunization_facts_refresh"),
    (jobs, "immunization_status_refresh"), (jobs, "immunization_monthly_aggregate"), (jobs, "location_seed_import"),
    (jobs, "incremental_watermark_scan"), (reports, "coverage_summary"), (reports, "indicator_by_facility"),
    (reports, "monthly_consumption"), (quality, "duplicate_keys"), (quality, "aggregate_reconciliation"),
]


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_runs(spark, data_root, module, name):
    df = getattr(module, name)(spark, os.path.join(data_root, "sf0.001"))
    assert df.count() >= 0
    assert len(df.columns) > 0


def test_current_rows_are_unique_per_resource(spark, data_root):
    df = jobs.resource_scan_latest(spark, os.path.join(data_root, "sf0.001"))
    assert df.count() == df.select("resource_type", "resource_id").distinct().count()


def test_aggregate_levels_reconcile_with_national(spark, data_root):
    agg = jobs.immunization_monthly_aggregate(spark, os.path.join(data_root, "sf0.01"))
    cov = agg.where("indicator_code LIKE 'IMM-COV-%'")
    totals = {(r["level"], r["indicator_code"]): r["s"] for r in
              cov.groupBy("level", "indicator_code").agg({"due": "sum"}).withColumnRenamed("sum(due)", "s").collect()}
    for (level, code), due in totals.items():
        assert due == totals[("national", code)], (level, code)
