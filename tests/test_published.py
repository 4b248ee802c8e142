"""Jobs that publish tables: a second run finds the first one's tables and changes nothing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from healthloom.operators import storage
from healthloom.plans import cohort_reports, jobs, reports

PUBLISHED = {
    jobs.location_dimension_refresh: ("stg_locations", "dim_locations"),
    jobs.workforce_dimension_refresh: (
        "stg_practitioners", "stg_practitioner_roles", "stg_care_teams", "bridge_care_team_members",
        "dim_organization_affiliations", "location_affiliation_counts", "dim_practitioner_assignments"),
    jobs.client_dimension_refresh: ("stg_patients", "bridge_household_members", "dim_households", "dim_patients"),
    jobs.supply_surveillance_refresh: (
        "dim_commodities", "dim_current_commodity_stock", "fact_commodity_stockout_periods", "fact_cebs_observation_components",
        "fact_cebs_observations", "fact_commodity_stock_movements"),
    reports.monthly_consumption: ("mv_monthly_consumption",),
    reports.cebs_monthly_summary: ("mv_cebs_monthly_summary",),
}


@pytest.mark.parametrize("job", PUBLISHED, ids=lambda job: job.__name__)
def test_a_rerun_publishes_the_same_tables(spark, data_root, tmp_path, job):
    folder = os.path.join(data_root, "sf0.001")
    first = sorted(map(str, job(spark, folder, table_dir=str(tmp_path)).collect()))
    assert first == sorted(map(str, job(spark, folder, table_dir=str(tmp_path)).collect()))
    for name in PUBLISHED[job]:
        table = storage.VersionedTable(spark, f"{tmp_path}/{name}")
        assert len(table.versions()) == 2 and table.read().count() > 0, name


def test_scans_resume_and_histories_grow_between_calls(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    first = jobs.incremental_watermark_scan(spark, folder)
    resumed = jobs.incremental_watermark_scan(spark, folder, stored_watermark=None)
    newest = first.agg(F.max("_airbyte_extracted_at")).first()[0]
    assert 0 < resumed.count() < first.count()
    assert resumed.agg(F.min("_airbyte_extracted_at")).first()[0] >= newest - dt.timedelta(days=1)
    jobs.snapshot_history_append(spark, folder, dt.date(2025, 11, 1))
    months = jobs.snapshot_history_append(spark, folder).groupBy("snapshot_month").count().collect()
    assert {r["snapshot_month"] for r in months} == {dt.date(2025, 11, 1), dt.date(2025, 12, 1)}
    assert len({r["count"] for r in months}) == 1


def test_purged_status_is_the_stored_one(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    jobs.immunization_status_refresh(spark, folder, [(dt.date(2025, 9, 1), dt.date(2025, 10, 1))])
    kept = {r["period_start"] for r in jobs.status_retention_purge(spark, folder).collect()}
    assert kept == {dt.date(2025, month, 1) for month in (10, 11, 12)}


def test_vht_activity_counts_overlapping_windows(spark, data_root):
    found = cohort_reports.vht_activity(spark, os.path.join(data_root, "sf0.001"))
    rows = found.collect()
    assert rows and len({r["practitioner_id"] for r in rows}) == len(rows)
    for r in rows:
        assert r["doses_last_3_months"] <= r["doses_this_year"] <= r["doses_all_time"]
        assert r["patients_last_3_months"] <= r["patients_this_year"] and r["households_last_3_months"] <= r["households_this_year"]
        assert r["never_reported"] == (r["last_dose_date"] is None)
