"""Queries checked against independent DuckDB SQL over the same landed tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from healthloom.plans import jobs, quality, reports

CASES = [
    (reports.flag_summary, reports.FLAG_SUMMARY_SQL),
    (reports.condition_summary, reports.CONDITION_SUMMARY_SQL),
    (quality.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    (reports.household_sizes, reports.HOUSEHOLD_SIZES_SQL),
    (jobs.programme_headcount, jobs.PROGRAMME_HEADCOUNT_SQL),
    (jobs.zero_dose_penta1, jobs.ZERO_DOSE_PENTA1_SQL),
    (reports.flagged_children, reports.FLAGGED_CHILDREN_SQL),
    (reports.facility_kpi_pivot, reports.FACILITY_KPI_PIVOT_SQL),
    (reports.top_facilities, reports.TOP_FACILITIES_SQL),
    (reports.village_burden, reports.VILLAGE_BURDEN_SQL),
    (reports.antigen_coverage_table, reports.ANTIGEN_COVERAGE_TABLE_SQL),
    (reports.indicator_by_facility, reports.INDICATOR_BY_FACILITY_SQL),
    (quality.dose_sequence_check, quality.DOSE_SEQUENCE_CHECK_SQL),
    (quality.dose_before_birth, quality.DOSE_BEFORE_BIRTH_SQL),
    (quality.source_reconciliation, quality.SOURCE_RECONCILIATION_SQL),
    (quality.aggregate_reconciliation, quality.AGGREGATE_RECONCILIATION_SQL),
    (reports.recovery_doses, reports.RECOVERY_DOSES_SQL),
    (reports.dose_uptake, reports.DOSE_UPTAKE_SQL),
    (reports.monthly_consumption, reports.MONTHLY_CONSUMPTION_SQL),
    (reports.monthly_movements, reports.MONTHLY_MOVEMENTS_SQL),
    (reports.stockouts_by_facility, reports.STOCKOUTS_BY_FACILITY_SQL),
    (reports.cebs_summary, reports.CEBS_SUMMARY_SQL),
    (reports.cebs_monthly_summary, reports.CEBS_MONTHLY_SUMMARY_SQL),
    (reports.observation_summary, reports.OBSERVATION_SUMMARY_SQL),
    (reports.age_group_distribution, reports.AGE_GROUP_DISTRIBUTION_SQL),
    (reports.mapped_locations_by_facility, reports.MAPPED_LOCATIONS_BY_FACILITY_SQL),
]


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(rows):
    return sorted((tuple("" if v is None else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    ours = [tuple(r) for r in job(spark, folder).collect()]
    theirs = _duck(folder, sql)
    assert _norm(ours) == _norm(theirs)


def test_odd_rows_match_reference_sql(spark, data_root):
    folder = os.path.join(data_root, "odd")
    for job, sql in CASES:
        assert _norm([tuple(r) for r in job(spark, folder).collect()]) == _norm(_duck(folder, sql)), job.__name__


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_location_tree_matches_recursive_sql(spark, data_root, scale):
    from healthloom.plans import jobs as j

    folder = os.path.join(data_root, scale)
    ours = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in j.location_tree(spark, folder).collect()]
    theirs = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in _duck(folder, j.LOCATION_TREE_SQL)]
    assert _norm(ours) == _norm(theirs)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_doses_match_recursive_sql(spark, data_root, scale):
    from healthloom.plans import jobs as j

    folder = os.path.join(data_root, scale)
    cols = ["questionnaire_response_id", "source_form", "source_link_id", "vaccine_name", "patient_id",
            "administered_date", "programme", "antigen_group", "dose_label"]
    ours = [tuple(r) for r in j.immunization_facts_refresh(spark, folder).select(*cols).collect()]
    assert _norm(ours) == _norm(_duck(folder, j.IMMUNIZATION_DOSES_SQL))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_status_matches_sql(spark, data_root, scale):
    from healthloom.plans import jobs as j

    folder = os.path.join(data_root, scale)
    ours = [tuple(r) for r in j.immunization_status_refresh(spark, folder).collect()]
    assert _norm(ours) == _norm(_duck(folder, j.IMMUNIZATION_STATUS_SQL))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_client_households_and_locations_match_sql(spark, data_root, scale):
    from healthloom.plans import jobs as j

    folder = os.path.join(data_root, scale)
    ours = [tuple(r) for r in j.client_dimension_refresh(spark, folder).select("patient_id", "household_id", "location_id").collect()]
    assert _norm(ours) == _norm(_duck(folder, j.CLIENT_HOUSEHOLD_LOCATION_SQL))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_aggregate_matches_sql(spark, data_root, scale):
    from healthloom.plans import jobs as j

    folder = os.path.join(data_root, scale)
    ours = [tuple(r) for r in j.immunization_monthly_aggregate(spark, folder).collect()]
    assert _norm(ours) == _norm(_duck(folder, j.IMMUNIZATION_MONTHLY_AGGREGATE_SQL))


def test_backfill_of_odd_rows_matches_sql(spark, data_root):
    from healthloom.plans import jobs as j

    folder = os.path.join(data_root, "odd")
    ours = [tuple(r) for r in j.immunization_aggregate_backfill(spark, folder).collect()]
    assert _norm(ours) == _norm(_duck(folder, j.IMMUNIZATION_AGGREGATE_BACKFILL_SQL))


@pytest.mark.parametrize("job,sql", [("indicator_trend", "INDICATOR_TREND_SQL"), ("coverage_trend", "COVERAGE_TREND_SQL")])
def test_backfill_reports_match_sql(spark, data_root, job, sql):
    folder = os.path.join(data_root, "sf0.01")
    ours = [tuple(r) for r in getattr(reports, job)(spark, folder).collect()]
    assert _norm(ours) == _norm(_duck(folder, getattr(reports, sql)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_client_profile_matches_sql(spark, data_root, scale):
    from healthloom.plans import jobs as j

    folder = os.path.join(data_root, scale)
    cols = ["patient_id", "full_name", "phone", "age_days", "age_months", "age_years", "age_group"]
    ours = [tuple(r) for r in j.client_dimension_refresh(spark, folder).select(*cols).collect()]
    assert _norm(ours) == _norm(_duck(folder, j.CLIENT_PROFILE_SQL))
