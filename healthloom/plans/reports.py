"""Reports over the warehouse: supply, surveillance, workforce, clients and immunization.

Every report is a DataFrame plan over warehouse tables; grouping keys that
may be NULL form their own group, as in SQL.  Ranked reports give every row
a total order so reruns return the same ranking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthloom import settings
from healthloom.functions.fhir import month_start, pct
from healthloom.operators.ranking import ranked
from healthloom.operators.supply import decimal_sum
from healthloom.plans.jobs import REPORT_MONTH, STATUS_PERIODS, _w, publish
from healthloom.plans.warehouse import Warehouse

REPORT_PERIOD_START = dt.date(2025, 12, 1)
PREVIOUS_PERIOD_START = dt.date(2025, 11, 1)

# ---------------------------------------------------------------------------
# Supply
# ---------------------------------------------------------------------------


def current_stock_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current balance and unit per commodity with its reporting facility."""
    w = _w(spark, data_dir)
    stock = w.facility_of(w.current_stock, F.coalesce("location_id", "location_tag_id"))
    return stock.select("commodity_id", "commodity_name", "running_balance", "running_balance_unit",
                        "reporting_facility_name", "reporting_dhis2_orgunit_uid", "last_updated")


def _movements_by_facility(w: Warehouse) -> DataFrame:
    moves = w.facility_of(w.stock_movements, F.coalesce("location_id", "location_tag_id"))
    return moves.withColumn("report_month", month_start("effective_at"))


def monthly_consumption(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Publish the consumed quantity per month, commodity and reporting facility (any status)."""
    moves = _movements_by_facility(_w(spark, data_dir)).where(F.col("movement_type") == "consumption")
    report = moves.groupBy("reporting_facility_name", "reporting_dhis2_orgunit_uid", "commodity_name",
                           "report_month").agg(decimal_sum("event_quantity").alias("quantity_consumed"))
    return publish(spark, data_dir, {"mv_monthly_consumption": report}, table_dir)["mv_monthly_consumption"]


def _consumption_sql() -> str:
    from healthloom.plans.jobs import LOCATION_TREE_SQL, _current_rows_sql

    return f"""
WITH tree AS (SELECT * FROM ({LOCATION_TREE_SQL})),
commodities AS (
  SELECT json_extract_string(resource, '$.id') AS commodity_id, json_extract_string(resource, '$.name') AS commodity_name
  FROM ({_current_rows_sql('raw_group')})
  WHERE json_extract_string(resource, '$.code.coding[0].code') = '{settings.COMMODITY_GROUP_CODE}'
),
obs AS (
  SELECT resource,
         json_extract_string(resource, '$.subject.reference') AS subject,
         trim(json_extract_string(resource, '$.effectiveDateTime')) AS eff
  FROM ({_current_rows_sql('raw_observation')})
  WHERE json_extract_string(resource, '$.category[0].coding[0].code') = '{settings.SUPPLY_CATEGORY_CODE}'
),
moves AS (
  SELECT split_part(subject, '/', 2) AS commodity_id,
         coalesce(CASE WHEN split_part(subject, '/', 1) = 'Location' AND strpos(subject, '/') > 0
                       THEN nullif(split_part(subject, '/', 2), '') END,
                  json_extract_string(list_filter(CAST(json_extract(resource, '$.meta.tag') AS JSON[]),
                    lambda t: json_extract_string(t, '$.system') = '{settings.TAG_SYSTEM_PREFIX}{settings.TAG_LOCATION}')[1], '$.code'))
           AS location_id,
         CASE WHEN regexp_matches(eff, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(substr(eff, 1, 10) AS DATE) IS NOT NULL
              THEN CAST(date_trunc('month', timezone('UTC', TRY_CAST(eff AS TIMESTAMPTZ))) AS DATE) END AS report_month,
         TRY_CAST(trim(json_extract_string(resource, '$.valueQuantity.value')) AS DECIMAL(28, 10)) AS quantity
  FROM obs
  WHERE split_part(subject, '/', 1) = 'Group' AND strpos(subject, '/') > 0 AND split_part(subject, '/', 2) <> ''
    AND coalesce(json_extract_string(resource, '$.code.coding[0].code'), json_extract_string(resource, '$.code.text')) = 'consumption'
)
SELECT t.reporting_facility_name, t.reporting_dhis2_orgunit_uid, c.commodity_name, m.report_month,
       CAST(sum(coalesce(m.quantity, 0)) AS DECIMAL(38, 10)) AS quantity_consumed
FROM moves m LEFT JOIN commodities c USING (commodity_id) LEFT JOIN tree t ON t.location_id = m.location_id
GROUP BY 1, 2, 3, 4
"""


# Consumed quantity per month, commodity and facility, computed independently in DuckDB.
MONTHLY_CONSUMPTION_SQL = _consumption_sql()


_MOVEMENT_TYPE_CASE = ("CASE event_code "
                       + " ".join(f"WHEN '{code}' THEN '{kind}'" for code, kind in settings.MOVEMENT_TYPES.items())
                       + " ELSE CASE WHEN movement_code IN ("
                       + ", ".join(f"'{c}'" for c in settings.MOVEMENT_CATEGORY_TYPES)
                       + ") THEN movement_code ELSE 'other' END END")


def _supply_sql(select_and_group: str, flags: bool = False) -> str:
    from healthloom.plans.jobs import LOCATION_TREE_SQL, _current_rows_sql

    location_tag = (f"json_extract_string(list_filter(CAST(json_extract(resource, '$.meta.tag') AS JSON[]), "
                    f"lambda t: json_extract_string(t, '$.system') = '{settings.TAG_SYSTEM_PREFIX}{settings.TAG_LOCATION}')[1], '$.code')")
    source = f"""
stockouts AS (
  SELECT split_part(json_extract_string(resource, '$.subject.reference'), '/', 2) AS commodity_id,
         {location_tag} AS location_id, json_extract_string(resource, '$.status') = 'active' AS is_current
  FROM ({_current_rows_sql('raw_flag')})
  WHERE split_part(json_extract_string(resource, '$.subject.reference'), '/', 1) = 'Group'
    AND strpos(json_extract_string(resource, '$.subject.reference'), '/') > 0
    AND split_part(json_extract_string(resource, '$.subject.reference'), '/', 2) <> ''
    AND json_extract_string(resource, '$.code.coding[0].code') = '{settings.STOCKOUT_FLAG_CODE}'
)""" if flags else f"""
obs AS (
  SELECT resource, json_extract_string(resource, '$.subject.reference') AS subject,
         trim(json_extract_string(resource, '$.effectiveDateTime')) AS eff,
         coalesce(json_extract_string(resource, '$.code.coding[0].code'), json_extract_string(resource, '$.code.text')) AS event_code,
         json_extract_string(resource, '$.category[1].coding[0].code') AS movement_code
  FROM ({_current_rows_sql('raw_observation')})
  WHERE json_extract_string(resource, '$.category[0].coding[0].code') = '{settings.SUPPLY_CATEGORY_CODE}'
),
moves AS (
  SELECT split_part(subject, '/', 2) AS commodity_id,
         coalesce(CASE WHEN split_part(subject, '/', 1) = 'Location' AND strpos(subject, '/') > 0
                       THEN nullif(split_part(subject, '/', 2), '') END, {location_tag}) AS location_id,
         CASE WHEN regexp_matches(eff, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(substr(eff, 1, 10) AS DATE) IS NOT NULL
              THEN CAST(date_trunc('month', timezone('UTC', TRY_CAST(eff AS TIMESTAMPTZ))) AS DATE) END AS report_month,
         TRY_CAST(trim(json_extract_string(resource, '$.valueQuantity.value')) AS DECIMAL(28, 10)) AS quantity,
         {_MOVEMENT_TYPE_CASE} AS movement_type
  FROM obs
  WHERE split_part(subject, '/', 1) = 'Group' AND strpos(subject, '/') > 0 AND split_part(subject, '/', 2) <> ''
)"""
    return f"""
WITH tree AS (SELECT * FROM ({LOCATION_TREE_SQL})),
commodities AS (
  SELECT json_extract_string(resource, '$.id') AS commodity_id, json_extract_string(resource, '$.name') AS commodity_name
  FROM ({_current_rows_sql('raw_group')})
  WHERE json_extract_string(resource, '$.code.coding[0].code') = '{settings.COMMODITY_GROUP_CODE}'
),
{source.strip()}
{select_and_group}
"""


# Quantity and record count per month, facility, commodity and movement type, computed independently in DuckDB.
MONTHLY_MOVEMENTS_SQL = _supply_sql("""
SELECT t.reporting_facility_name, t.reporting_dhis2_orgunit_uid, c.commodity_name, m.report_month, m.movement_type,
       CAST(sum(coalesce(m.quantity, 0)) AS DECIMAL(38, 10)) AS total_quantity, count(*) AS record_count
FROM moves m LEFT JOIN commodities c USING (commodity_id) LEFT JOIN tree t ON t.location_id = m.location_id
GROUP BY 1, 2, 3, 4, 5
""")

# All and current stock-outs per facility and commodity, computed independently in DuckDB.
STOCKOUTS_BY_FACILITY_SQL = _supply_sql("""
SELECT t.reporting_facility_name, t.reporting_dhis2_orgunit_uid, c.commodity_name,
       count(*) AS total_stockouts, count(*) FILTER (WHERE s.is_current) AS current_stockouts
FROM stockouts s LEFT JOIN commodities c USING (commodity_id) LEFT JOIN tree t ON t.location_id = s.location_id
GROUP BY 1, 2, 3
""", flags=True)


def monthly_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and record count per month, facility, commodity and movement type."""
    moves = _movements_by_facility(_w(spark, data_dir))
    return moves.groupBy("reporting_facility_name", "reporting_dhis2_orgunit_uid", "commodity_name",
                         "report_month", "movement_type").agg(
        decimal_sum("event_quantity").alias("total_quantity"), F.count(F.lit(1)).alias("record_count"))


def current_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open stock-outs with the facility of their location tag, newest first."""
    w = _w(spark, data_dir)
    open_ = w.facility_of(w.stockout_periods.where("is_current"), "location_tag_id")
    return open_.select("flag_id", "reporting_facility_name", "reporting_dhis2_orgunit_uid", "commodity_name",
                        "started_at", "ended_at", "duration_seconds").orderBy(
        F.col("started_at").desc_nulls_last(), F.col("flag_id").asc())


def stockouts_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """All and current stock-outs per facility and commodity."""
    w = _w(spark, data_dir)
    rows = w.facility_of(w.stockout_periods, "location_tag_id")
    return rows.groupBy("reporting_facility_name", "reporting_dhis2_orgunit_uid", "commodity_name").agg(
        F.count(F.lit(1)).alias("total_stockouts"), F.count_if("is_current").alias("current_stockouts"))


# ---------------------------------------------------------------------------
# Surveillance
# ---------------------------------------------------------------------------


def _cebs_by_facility(w: Warehouse) -> DataFrame:
    return w.facility_of(w.cebs_observations, "location_id")


def _cebs_sql(select_and_group: str) -> str:
    from healthloom.plans.jobs import LOCATION_TREE_SQL, _current_rows_sql

    location_tag = (f"json_extract_string(list_filter(CAST(json_extract(resource, '$.meta.tag') AS JSON[]), "
                    f"lambda t: json_extract_string(t, '$.system') = '{settings.TAG_SYSTEM_PREFIX}{settings.TAG_LOCATION}')[1], '$.code')")
    return f"""
WITH tree AS (SELECT * FROM ({LOCATION_TREE_SQL})),
reports AS (
  SELECT json_extract_string(resource, '$.status') AS status,
         json_extract_string(resource, '$.category[0].coding[0].code') AS category,
         json_extract_string(resource, '$.code.coding[0].code') AS signal_code,
         json_extract_string(resource, '$.subject.reference') AS subject,
         {location_tag} AS location_tag,
         trim(json_extract_string(resource, '$.effectiveDateTime')) AS eff
  FROM ({_current_rows_sql('raw_observation')})
  WHERE json_extract_string(resource, '$.category[0].coding[0].system') = '{settings.CEBS_CATEGORY_SYSTEM}'
    AND json_extract_string(resource, '$.category[0].coding[0].code') IN ('{settings.CEBS_SIGNAL_CATEGORY}', '{settings.CEBS_NO_SIGNAL_CATEGORY}')
    AND coalesce(json_array_length(json_extract(resource, '$.component')), 0) > 0
),
labelled AS (
  SELECT signal_code,
         CASE WHEN status = 'preliminary' THEN 'awaiting_verification'
              WHEN status = 'final' AND category = '{settings.CEBS_SIGNAL_CATEGORY}' THEN 'verified_threat'
              WHEN status = 'final' AND category = '{settings.CEBS_NO_SIGNAL_CATEGORY}' THEN 'no_signal'
              WHEN status = 'cancelled' THEN 'dismissed' ELSE status END AS status_label,
         coalesce(CASE WHEN split_part(subject, '/', 1) = 'Location' AND strpos(subject, '/') > 0
                       THEN nullif(split_part(subject, '/', 2), '') END, location_tag) AS location_id,
         CASE WHEN regexp_matches(eff, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(substr(eff, 1, 10) AS DATE) IS NOT NULL
              THEN CAST(date_trunc('month', timezone('UTC', TRY_CAST(eff AS TIMESTAMPTZ))) AS DATE) END AS report_month
  FROM reports
)
{select_and_group}
"""


# Surveillance reports per facility, status label and signal, computed independently in DuckDB.
CEBS_SUMMARY_SQL = _cebs_sql("""
SELECT t.reporting_facility_name, t.reporting_dhis2_orgunit_uid, l.status_label, l.signal_code, count(*) AS total
FROM labelled l LEFT JOIN tree t ON t.location_id = l.location_id GROUP BY 1, 2, 3, 4
""")

# Surveillance reports per month, facility, status label and signal, computed independently in DuckDB.
CEBS_MONTHLY_SUMMARY_SQL = _cebs_sql("""
SELECT l.report_month, t.reporting_facility_name, t.reporting_dhis2_orgunit_uid, l.status_label, l.signal_code,
       count(*) AS total
FROM labelled l LEFT JOIN tree t ON t.location_id = l.location_id GROUP BY 1, 2, 3, 4, 5
""")


def cebs_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveillance reports per facility, status label and signal."""
    rows = _cebs_by_facility(_w(spark, data_dir))
    return rows.groupBy("reporting_facility_name", "reporting_dhis2_orgunit_uid", "status_label", "signal_code").agg(
        F.count(F.lit(1)).alias("total"))


def cebs_monthly_summary(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Publish the surveillance reports per month, facility, status label and signal."""
    rows = _cebs_by_facility(_w(spark, data_dir)).withColumn("report_month", month_start("effective_at"))
    report = rows.groupBy("report_month", "reporting_facility_name", "reporting_dhis2_orgunit_uid", "status_label",
                          "signal_code").agg(F.count(F.lit(1)).alias("total"))
    return publish(spark, data_dir, {"mv_cebs_monthly_summary": report}, table_dir)["mv_cebs_monthly_summary"]


def cebs_pending_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals awaiting a supervisor's verification, newest first."""
    rows = _cebs_by_facility(_w(spark, data_dir)).where(F.col("status_label") == "awaiting_verification")
    return rows.select("observation_id", "effective_at", "signal_code", "signal_label", "vht_name", "vht_village",
                       "reporting_facility_name").orderBy(F.col("effective_at").desc_nulls_last(), "observation_id")


def cebs_reporter_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each surveillance report with its reporter's current assignments (one row per assignment)."""
    w = _w(spark, data_dir)
    assignments = w.practitioner_assignments.select(
        F.col("practitioner_id").alias("_reporter"), "assignment_id", "practitioner_name",
        F.col("location_id").alias("assigned_location_id"))
    reports = w.cebs_observations
    return reports.join(assignments, reports["reporter_id"] == assignments["_reporter"], "left").select(
        "observation_id", "effective_at", "signal_code", "status_label", "vht_name", "assignment_id",
        "practitioner_name", "assigned_location_id")


# ---------------------------------------------------------------------------
# Observations, geography, workforce, clients
# ---------------------------------------------------------------------------


def _observation_summary_sql() -> str:
    from healthloom.plans.jobs import LOCATION_TREE_SQL, _current_rows_sql

    location_tag = (f"json_extract_string(list_filter(CAST(json_extract(resource, '$.meta.tag') AS JSON[]), "
                    f"lambda t: json_extract_string(t, '$.system') = '{settings.TAG_SYSTEM_PREFIX}{settings.TAG_LOCATION}')[1], '$.code')")
    return f"""
WITH tree AS (SELECT * FROM ({LOCATION_TREE_SQL})),
obs AS (
  SELECT json_extract_string(resource, '$.subject.reference') AS subject, {location_tag} AS location_tag,
         trim(json_extract_string(resource, '$.effectiveDateTime')) AS eff,
         json_extract_string(resource, '$.category[0].coding[0].code') AS category_1_code,
         json_extract_string(resource, '$.code.coding[0].code') AS code
  FROM ({_current_rows_sql('raw_observation')})
),
placed AS (
  SELECT category_1_code, code,
         coalesce(CASE WHEN split_part(subject, '/', 1) = 'Location' AND strpos(subject, '/') > 0
                       THEN nullif(split_part(subject, '/', 2), '') END, location_tag) AS location_id,
         CASE WHEN regexp_matches(eff, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(substr(eff, 1, 10) AS DATE) IS NOT NULL
              THEN CAST(date_trunc('month', timezone('UTC', TRY_CAST(eff AS TIMESTAMPTZ))) AS DATE) END AS report_month
  FROM obs
)
SELECT p.report_month, t.reporting_facility_name, t.reporting_dhis2_orgunit_uid, p.category_1_code, p.code,
       count(*) AS total_observations
FROM placed p LEFT JOIN tree t ON t.location_id = p.location_id GROUP BY 1, 2, 3, 4, 5
"""


# Observation counts per month, facility, first category and code, computed independently in DuckDB.
OBSERVATION_SUMMARY_SQL = _observation_summary_sql()


def _age_groups_sql() -> str:
    from healthloom.plans.jobs import CLIENT_PROFILE_SQL

    return f"SELECT age_group, count(*) AS patients FROM ({CLIENT_PROFILE_SQL}) GROUP BY 1"


# Patients per reporting age band at 2026-01-01, computed independently in DuckDB.
AGE_GROUP_DISTRIBUTION_SQL = _age_groups_sql()


def _mapped_locations_sql() -> str:
    from healthloom.plans.jobs import LOCATION_TREE_SQL

    anchors = ", ".join(f"'{a}'" for a in settings.LOCATION_ANCHORS)
    return f"""
WITH tree AS (SELECT * FROM ({LOCATION_TREE_SQL})),
cut AS (
  SELECT *, list_position(list_transform(name_path, lambda n: list_contains([{anchors}], lower(trim(n)))), true) AS pos
  FROM tree WHERE reporting_dhis2_orgunit_uid IS NOT NULL
)
SELECT CASE WHEN pos > 0 THEN list_slice(name_path, pos, len(name_path))[2] END AS district_name,
       reporting_facility_name, count(*) AS mapped_locations
FROM cut GROUP BY 1, 2
"""


# Mapped locations per district and reporting facility, computed independently in DuckDB.
MAPPED_LOCATIONS_BY_FACILITY_SQL = _mapped_locations_sql()


def observation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation counts per month, reporting facility, first category and code."""
    w = _w(spark, data_dir)
    rows = w.facility_of(w.fact_observations, F.coalesce("location_id", "location_tag_id"))
    return rows.withColumn("report_month", month_start("effective_at")).groupBy(
        "report_month", "reporting_facility_name", "reporting_dhis2_orgunit_uid", "category_1_code", "code").agg(
        F.count(F.lit(1)).alias("total_observations"))


def mapped_locations_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped locations per district and reporting facility."""
    dim = _w(spark, data_dir).dim_locations.where(F.col("reporting_dhis2_orgunit_uid").isNotNull())
    return dim.groupBy("district_name", "reporting_facility_name").agg(F.count(F.lit(1)).alias("mapped_locations"))


def workforce_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignments per user type, mapping level, district and facility."""
    w = _w(spark, data_dir)
    dim = w.dim_locations.select(F.col("location_id").alias("_loc"), "mapping_level", "district_name",
                                 "health_facility_name")
    a = w.practitioner_assignments
    rows = a.join(dim, a["location_id"] == dim["_loc"], "left")
    return rows.groupBy("user_type", "mapping_level", "district_name", "health_facility_name").agg(
        F.count(F.lit(1)).alias("total"))


def unassigned_practitioners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Practitioner roles that reach no location."""
    a = _w(spark, data_dir).practitioner_assignments
    return a.where(F.col("location_id").isNull()).select(
        "assignment_id", "practitioner_role_id", "practitioner_id", "practitioner_name", "is_supervisor")


def age_group_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per reporting age band at the reporting date."""
    return _w(spark, data_dir).dim_patients.groupBy("age_group").agg(F.count(F.lit(1)).alias("patients"))


def household_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per household, inactive members included."""
    from healthloom.operators.clients import household_sizes as sizes

    w = _w(spark, data_dir)
    return sizes(w.dim_households, w.bridge_household_members)


# Current-version selection in SQL (DuckDB dialect), shared by the check queries below.
_CURRENT_ROWS_SQL = """
SELECT resource FROM (
  SELECT resource, row_number() OVER (
      PARTITION BY json_extract_string(resource, '$.id')
      ORDER BY _airbyte_extracted_at DESC,
               CASE WHEN regexp_matches(json_extract_string(resource, '$.meta.lastUpdated'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN TRY_CAST(json_extract_string(resource, '$.meta.lastUpdated') AS TIMESTAMPTZ) END DESC NULLS LAST,
               _airbyte_raw_id DESC) AS rn
  FROM __TABLE__
  WHERE json_extract_string(resource, '$.id') IS NOT NULL AND trim(json_extract_string(resource, '$.id')) <> ''
) WHERE rn = 1
"""

# Flags per status, code and display, computed independently in DuckDB over the raw table.
FLAG_SUMMARY_SQL = f"""
WITH current_flags AS ({_CURRENT_ROWS_SQL.replace('__TABLE__', 'raw_flag')})
SELECT json_extract_string(resource, '$.status') AS status,
       json_extract_string(resource, '$.code.coding[0].code') AS code,
       json_extract_string(resource, '$.code.coding[0].display') AS code_display,
       count(*) AS total
FROM current_flags GROUP BY 1, 2, 3
"""

# Total and active conditions per code and display, computed independently in DuckDB.
CONDITION_SUMMARY_SQL = f"""
WITH current_conditions AS ({_CURRENT_ROWS_SQL.replace('__TABLE__', 'raw_condition')})
SELECT json_extract_string(resource, '$.code.coding[0].code') AS code,
       json_extract_string(resource, '$.code.coding[0].display') AS code_display,
       count(*) AS total_conditions,
       count(*) FILTER (WHERE coalesce(json_extract_string(resource, '$.clinicalStatus.coding[0].code')
                                       IN ('active', 'recurrence', 'relapse'), true)) AS active_conditions
FROM current_conditions GROUP BY 1, 2
"""


# Members per household (inactive included), computed independently in DuckDB.
HOUSEHOLD_SIZES_SQL = f"""
WITH current_groups AS ({_CURRENT_ROWS_SQL.replace('__TABLE__', 'raw_group')}),
households AS (
  SELECT json_extract_string(resource, '$.id') AS household_id, json_extract_string(resource, '$.name') AS household_name,
         resource
  FROM current_groups WHERE json_extract_string(resource, '$.code.coding[0].code') = '35359004'
),
members AS (
  SELECT DISTINCT h.household_id, split_part(m.ref, '/', 2) AS patient_id
  FROM households h,
       LATERAL (SELECT unnest(json_extract_string(h.resource, '$.member[*].entity.reference')) AS ref) m
  WHERE strpos(m.ref, '/') > 0 AND split_part(m.ref, '/', 1) = 'Patient' AND split_part(m.ref, '/', 2) <> ''
)
SELECT h.household_id, h.household_name, count(m.patient_id) AS member_count
FROM households h LEFT JOIN members m USING (household_id)
GROUP BY 1, 2
"""


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flags per status, code and display."""
    return _w(spark, data_dir).fact_flags.groupBy("status", "code", "code_display").agg(
        F.count(F.lit(1)).alias("total"))


def condition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and active conditions per code and display."""
    return _w(spark, data_dir).fact_conditions.groupBy("code", "code_display").agg(
        F.count(F.lit(1)).alias("total_conditions"), F.count_if("is_active").alias("active_conditions"))


# ---------------------------------------------------------------------------
# Immunization status reports
# ---------------------------------------------------------------------------


def _status(w: Warehouse, period_start: dt.date) -> DataFrame:
    """Status rows of one period; the standard refresh periods share one computed frame."""
    if any(p[0] == period_start for p in STATUS_PERIODS):
        return w.immunization_status(list(STATUS_PERIODS)).where(F.col("period_start") == F.lit(period_start))
    from healthloom.operators.immunization import month_periods

    return w.immunization_status(month_periods(period_start, period_start))


def coverage_summary(spark: SparkSession, data_dir: str, period_start: dt.date = REPORT_PERIOD_START) -> DataFrame:
    """Due, received, missing and coverage per dose: overall, per district and per facility."""
    w = _w(spark, data_dir)
    status = _status(w, period_start)
    names = w.dim_patients.select("patient_id", "district_name", "reporting_facility_name")
    rows = status.join(names, "patient_id", "left")
    groups = F.array(
        F.struct(F.lit("overall").alias("grouping"), F.lit(None).cast("string").alias("group_name")),
        F.struct(F.lit("district").alias("grouping"), F.col("district_name").alias("group_name")),
        F.struct(F.lit("facility").alias("grouping"), F.col("reporting_facility_name").alias("group_name")),
    )
    fanned = rows.select("programme", "antigen_group", "dose_label", "is_due", "received_date", F.inline(groups))
    agg = fanned.groupBy("grouping", "group_name", "programme", "antigen_group", "dose_label").agg(
        F.count_if("is_due").alias("due"),
        F.count_if(F.col("is_due") & F.col("received_date").isNotNull()).alias("received"),
    )
    return agg.select("grouping", "group_name", "programme", "antigen_group", "dose_label", "due", "received",
                      (F.col("due") - F.col("received")).alias("missing"), pct("received", "due").alias("coverage_pct"))


def _missing(w: Warehouse, period_start: dt.date) -> DataFrame:
    return _status(w, period_start).where(F.col("is_due") & F.col("received_date").isNull())


def missing_dose_line_list(spark: SparkSession, data_dir: str, period_start: dt.date = REPORT_PERIOD_START) -> DataFrame:
    """Due and unreceived doses for follow-up, most overdue first."""
    w = _w(spark, data_dir)
    names = w.dim_patients.select("patient_id", "full_name", "village_name", "reporting_facility_name")
    return _missing(w, period_start).join(names, "patient_id", "left").select(
        "patient_id", "full_name", "vaccine_name", "due_date", "days_overdue", "village_name",
        "reporting_facility_name").orderBy(F.col("days_overdue").desc_nulls_last(), "patient_id", "vaccine_name")


def missing_antigens_per_child(spark: SparkSession, data_dir: str, period_start: dt.date = REPORT_PERIOD_START) -> DataFrame:
    """Children with missing doses: the doses as one ordered string and the longest delay."""
    w = _w(spark, data_dir)
    rows = _missing(w, period_start)
    per_child = rows.groupBy("patient_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "programme", "antigen_group", "dose_number",
            F.concat_ws(" ", "antigen_group", "dose_label").alias("label")))).alias("_doses"),
        F.count(F.lit(1)).alias("missing_count"),
        F.max("days_overdue").alias("max_days_overdue"),
    )
    names = w.dim_patients.select("patient_id", "full_name", "village_name")
    return per_child.join(names, "patient_id", "left").select(
        "patient_id", "full_name", "village_name",
        F.array_join(F.transform("_doses", lambda d: d["label"]), ", ").alias("missing_antigens"),
        "missing_count", F.col("max_days_overdue").cast("int").alias("max_days_overdue"))


def _flagged_children_sql() -> str:
    from healthloom.plans.jobs import IMMUNIZATION_STATUS_SQL

    return f"""
WITH status AS (SELECT * FROM ({IMMUNIZATION_STATUS_SQL}) WHERE period_start = DATE '2025-12-01')
SELECT DISTINCT 'zero_dose' AS flag, patient_id FROM status WHERE is_zero_dose
UNION
SELECT DISTINCT 'under_immunised' AS flag, patient_id FROM status WHERE is_under_immunised
"""


# Distinct flagged children of December 2025 from the independent status query.
FLAGGED_CHILDREN_SQL = _flagged_children_sql()


def flagged_children(spark: SparkSession, data_dir: str, period_start: dt.date = REPORT_PERIOD_START) -> DataFrame:
    """Distinct zero-dose and distinct under-immunised children of a period."""
    status = _status(_w(spark, data_dir), period_start)
    zero = status.where("is_zero_dose").select(F.lit("zero_dose").alias("flag"), "patient_id")
    under = status.where("is_under_immunised").select(F.lit("under_immunised").alias("flag"), "patient_id")
    return zero.unionByName(under).distinct()


def _recovered_children(w: Warehouse) -> DataFrame:
    previous = _status(w, PREVIOUS_PERIOD_START).where("is_zero_dose").select("patient_id").distinct()
    start, end = REPORT_MONTH
    doses = w.doses.where(F.col("administered_date").between(F.lit(start), F.date_sub(F.lit(end), 1)))
    return previous, doses


def zero_dose_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children zero-dose last month who received a child or malaria dose this month."""
    w = _w(spark, data_dir)
    previous, doses = _recovered_children(w)
    counted = doses.where(F.col("programme").isin(settings.CHILD_PROGRAMME, settings.MALARIA_PROGRAMME)).join(
        previous, "patient_id", "left_semi")
    per_child = counted.groupBy("patient_id").agg(
        F.min("administered_date").alias("first_dose_date"), F.count(F.lit(1)).alias("doses_this_month"))
    names = w.dim_patients.select("patient_id", "full_name")
    return per_child.join(names, "patient_id", "left").select(
        "patient_id", "full_name", "first_dose_date", "doses_this_month")


def recovery_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dose received this month by children listed as recovered from zero-dose."""
    w = _w(spark, data_dir)
    _, doses = _recovered_children(w)
    recovered = zero_dose_recovery(spark, data_dir).select("patient_id")
    return doses.join(recovered, "patient_id", "left_semi").select(
        "questionnaire_response_id", "source_link_id", "vaccine_name", "patient_id", "administered_date", "programme")


def dose_uptake(spark: SparkSession, data_dir: str, dose: str = "DPT-HepB Hib 1 at 6 weeks Vaccine",
                first_day: dt.date = dt.date(2025, 10, 1), last_day: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Children whose first record of a dose falls within a date range."""
    from healthloom.operators.immunization import normalised_vaccine

    doses = _w(spark, data_dir).doses.where(
        F.col("patient_id").isNotNull() & (normalised_vaccine("vaccine_name") == dose))
    first = doses.groupBy("patient_id").agg(F.min("administered_date").alias("first_date"))
    return first.where(F.col("first_date").between(F.lit(first_day), F.lit(last_day)))


# ---------------------------------------------------------------------------
# Immunization aggregate reports
# ---------------------------------------------------------------------------


def _aggregate(w: Warehouse) -> DataFrame:
    return w.immunization_aggregate([REPORT_MONTH])


def antigen_coverage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child-dose coverage in display order for the nation and each facility."""
    agg = _aggregate(_w(spark, data_dir)).where(
        (F.col("programme") == settings.CHILD_PROGRAMME) & F.col("level").isin("national", "facility"))
    order = F.lit(len(settings.ANTIGEN_DISPLAY_ORDER) + 1)
    for i, antigen in reversed(list(enumerate(settings.ANTIGEN_DISPLAY_ORDER, start=1))):
        order = F.when(F.col("antigen_group") == antigen, i).otherwise(order)
    coverage = F.when((F.col("level") == "facility") & F.col("value").isNull(), F.lit(0.0)).otherwise(F.col("value"))
    return agg.select(
        "period_month", "level", "location_id", "antigen_group", "dose_label", order.cast("int").alias("display_order"),
        "due", "received", "missed", "late", coverage.alias("coverage_pct"),
    ).orderBy("level", "location_id", "display_order", "dose_label")


def indicator_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine dashboard widgets per facility, from one pass over the facility rows."""
    agg = _aggregate(_w(spark, data_dir)).where(F.col("level") == "facility")
    code, antigen, label, programme = F.col("indicator_code"), F.col("antigen_group"), F.col("dose_label"), F.col("programme")
    coverage = code.startswith("IMM-COV-")
    value, null_long, null_double = F.col("value"), F.lit(None).cast("long"), F.lit(None).cast("double")

    def widget(name, cond, count, val):
        return F.when(cond, F.struct(F.lit(name).alias("widget"), count.cast("long").alias("count"),
                                     val.cast("double").alias("value")))

    widgets = F.array(
        widget("zero_dose", code == "IMM-ZD-OPEN", value, null_double),
        widget("under_immunised", code == "IMM-UI-OPEN", value, null_double),
        widget("recovered", code == "IMM-RECOVERED", value, null_double),
        widget("fic", code == "IMM-FIC-COV", null_long, value),
        widget("dpt1", coverage & (antigen == "DPT-HepB-Hib") & (label == "Dose 1"), null_long, value),
        widget("mr1", coverage & (antigen == "Measles-Rubella") & (label == "Dose 1"), null_long, value),
        widget("mr2", coverage & (antigen == "Measles-Rubella") & (label == "Dose 2"), null_long, value),
        widget("hpv", coverage & (programme == settings.HPV_PROGRAMME), F.col("received_this_period"), null_double),
        widget("malaria", coverage & (programme == settings.MALARIA_PROGRAMME), F.col("received_this_period"),
               null_double),
    )
    rows = agg.select("location_id", "location_name", F.inline(F.filter(widgets, lambda x: x.isNotNull())))
    # Only the hpv and malaria widgets add several dose rows; the others have one row each.
    return rows.groupBy("location_id", "widget").agg(
        F.max("location_name").alias("location_name"), F.sum("count").cast("long").alias("count"),
        F.max("value").alias("value")).select("location_id", "location_name", "widget", "count", "value")


def _on_aggregate(sql: str) -> str:
    from healthloom.plans.jobs import IMMUNIZATION_MONTHLY_AGGREGATE_SQL

    return f"WITH agg AS (SELECT * FROM ({IMMUNIZATION_MONTHLY_AGGREGATE_SQL}))\n{sql}"


# The four KPIs per facility name, from the independent aggregate query.
FACILITY_KPI_PIVOT_SQL = _on_aggregate("""
SELECT location_name,
       CAST(sum(value) FILTER (WHERE indicator_code = 'IMM-ZD-OPEN') AS BIGINT) AS zero_dose,
       CAST(sum(value) FILTER (WHERE indicator_code = 'IMM-UI-OPEN') AS BIGINT) AS under_immunised,
       CAST(sum(value) FILTER (WHERE indicator_code = 'IMM-RECOVERED') AS BIGINT) AS recovered,
       sum(due) FILTER (WHERE indicator_code = 'IMM-FIC-COV') AS fic_due,
       sum(received) FILTER (WHERE indicator_code = 'IMM-FIC-COV') AS fic,
       round(100.0 * sum(received) FILTER (WHERE indicator_code = 'IMM-FIC-COV')
             / nullif(sum(due) FILTER (WHERE indicator_code = 'IMM-FIC-COV'), 0), 1) AS fic_pct
FROM agg WHERE level = 'facility' GROUP BY location_name
""")

# The 20 facilities with the most zero-dose children, from the independent aggregate query.
TOP_FACILITIES_SQL = _on_aggregate("""
SELECT CAST(row_number() OVER (ORDER BY value DESC, location_id) AS INTEGER) AS rank, location_id, location_name,
       CAST(value AS BIGINT) AS zero_dose
FROM agg WHERE level = 'facility' AND indicator_code = 'IMM-ZD-OPEN'
ORDER BY value DESC, location_id LIMIT 20
""")

# Villages ranked by zero-dose and under-immunised children, from the independent aggregate query.
VILLAGE_BURDEN_SQL = _on_aggregate("""
SELECT *, CAST(row_number() OVER (ORDER BY zero_dose DESC, under_immunised DESC, location_id) AS INTEGER) AS rank
FROM (
  SELECT location_id, max(location_name) AS location_name,
         CAST(coalesce(max(value) FILTER (WHERE indicator_code = 'IMM-ZD-OPEN'), 0) AS BIGINT) AS zero_dose,
         CAST(coalesce(max(value) FILTER (WHERE indicator_code = 'IMM-UI-OPEN'), 0) AS BIGINT) AS under_immunised
  FROM agg WHERE level = 'village' GROUP BY location_id
)
""")


# Display order of child antigens as a SQL CASE, for the check query below.
_DISPLAY_ORDER_CASE = ("CASE antigen_group "
                       + " ".join(f"WHEN '{a}' THEN {i}" for i, a in enumerate(settings.ANTIGEN_DISPLAY_ORDER, start=1))
                       + f" ELSE {len(settings.ANTIGEN_DISPLAY_ORDER) + 1} END")

# Child-dose coverage in display order, from the independent aggregate query.
ANTIGEN_COVERAGE_TABLE_SQL = _on_aggregate(f"""
SELECT period_month, level, location_id, antigen_group, dose_label,
       CAST({_DISPLAY_ORDER_CASE} AS INTEGER) AS display_order,
       due, received, missed, late,
       CASE WHEN level = 'facility' AND value IS NULL THEN 0.0 ELSE value END AS coverage_pct
FROM agg WHERE programme = 'child_immunization' AND level IN ('national', 'facility')
""")

# The nine dashboard widgets per facility, from the independent aggregate query.
INDICATOR_BY_FACILITY_SQL = _on_aggregate("""
SELECT location_id, max(location_name) AS location_name, widget, CAST(sum(cnt) AS BIGINT) AS count, max(val) AS value
FROM (
  SELECT location_id, location_name,
         CASE WHEN indicator_code = 'IMM-ZD-OPEN' THEN 'zero_dose' WHEN indicator_code = 'IMM-UI-OPEN' THEN 'under_immunised'
              WHEN indicator_code = 'IMM-RECOVERED' THEN 'recovered' WHEN indicator_code = 'IMM-FIC-COV' THEN 'fic'
              WHEN indicator_code LIKE 'IMM-COV-%' AND antigen_group = 'DPT-HepB-Hib' AND dose_label = 'Dose 1' THEN 'dpt1'
              WHEN indicator_code LIKE 'IMM-COV-%' AND antigen_group = 'Measles-Rubella' AND dose_label = 'Dose 1' THEN 'mr1'
              WHEN indicator_code LIKE 'IMM-COV-%' AND antigen_group = 'Measles-Rubella' AND dose_label = 'Dose 2' THEN 'mr2'
              WHEN indicator_code LIKE 'IMM-COV-%' AND programme = 'hpv_vaccine' THEN 'hpv'
              WHEN indicator_code LIKE 'IMM-COV-%' AND programme = 'malaria_vaccine' THEN 'malaria' END AS widget,
         CASE WHEN indicator_code IN ('IMM-ZD-OPEN', 'IMM-UI-OPEN', 'IMM-RECOVERED') THEN value
              WHEN programme IN ('hpv_vaccine', 'malaria_vaccine') THEN received_this_period END AS cnt,
         CASE WHEN indicator_code = 'IMM-FIC-COV'
                OR (indicator_code LIKE 'IMM-COV-%' AND antigen_group IN ('DPT-HepB-Hib', 'Measles-Rubella')) THEN value END AS val
  FROM agg WHERE level = 'facility'
) WHERE widget IS NOT NULL GROUP BY location_id, widget
""")


def _on_backfill(sql: str) -> str:
    from healthloom.plans.jobs import IMMUNIZATION_AGGREGATE_BACKFILL_SQL

    return f"WITH backfill AS (SELECT * FROM ({IMMUNIZATION_AGGREGATE_BACKFILL_SQL}))\n{sql}"


# Monthly totals of the count indicators over facilities, from the independent backfill query.
INDICATOR_TREND_SQL = _on_backfill("""
SELECT period_month, indicator_code, CAST(sum(value) AS BIGINT) AS total
FROM backfill WHERE level = 'facility' AND indicator_code IN ('IMM-ZD-OPEN', 'IMM-UI-OPEN', 'IMM-RECOVERED')
GROUP BY 1, 2
""")

# National dose coverage over 12 months and district FIC over 6, from the independent backfill query.
COVERAGE_TREND_SQL = _on_backfill("""
SELECT period_month, level, location_id, location_name, indicator_code, value FROM backfill
WHERE (level = 'national' AND indicator_code LIKE 'IMM-COV-%'
       AND period_month BETWEEN DATE '2025-01-01' AND DATE '2025-12-01')
   OR (level = 'district' AND indicator_code = 'IMM-FIC-COV'
       AND period_month BETWEEN DATE '2025-07-01' AND DATE '2025-12-01')
""")


def facility_kpi_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four KPIs as columns, one row per facility name."""
    agg = _aggregate(_w(spark, data_dir)).where(F.col("level") == "facility")
    code = F.col("indicator_code")
    out = agg.groupBy("location_name").agg(
        F.sum(F.when(code == "IMM-ZD-OPEN", F.col("value"))).cast("long").alias("zero_dose"),
        F.sum(F.when(code == "IMM-UI-OPEN", F.col("value"))).cast("long").alias("under_immunised"),
        F.sum(F.when(code == "IMM-RECOVERED", F.col("value"))).cast("long").alias("recovered"),
        F.sum(F.when(code == "IMM-FIC-COV", F.col("due"))).cast("long").alias("fic_due"),
        F.sum(F.when(code == "IMM-FIC-COV", F.col("received"))).cast("long").alias("fic"),
    )
    return out.withColumn("fic_pct", pct("fic", "fic_due"))


def _backfill(w: Warehouse, first: dt.date, last: dt.date) -> DataFrame:
    """Aggregate rows of a month range, taken from the programme backfill when it covers them."""
    from healthloom.operators.immunization import month_periods
    from healthloom.plans.jobs import BACKFILL_FIRST, BACKFILL_LAST

    if BACKFILL_FIRST <= first and last <= BACKFILL_LAST:
        full = w.immunization_aggregate(month_periods(BACKFILL_FIRST, BACKFILL_LAST))
        return full.where(F.col("period_month").between(F.lit(first), F.lit(last)))
    return w.immunization_aggregate(month_periods(first, last))


def coverage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """National dose coverage over 12 months and district FIC coverage over 6."""
    agg = _backfill(_w(spark, data_dir), dt.date(2025, 1, 1), dt.date(2025, 12, 1))
    national = (F.col("level") == "national") & F.col("indicator_code").startswith("IMM-COV-")
    district_fic = (F.col("level") == "district") & (F.col("indicator_code") == "IMM-FIC-COV") & (
        F.col("period_month") >= F.lit(dt.date(2025, 7, 1)))
    return agg.where(national | district_fic).select(
        "period_month", "level", "location_id", "location_name", "indicator_code", "value")


def indicator_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals of the count indicators over facilities."""
    from healthloom.plans.jobs import BACKFILL_FIRST, BACKFILL_LAST

    agg = _backfill(_w(spark, data_dir), BACKFILL_FIRST, BACKFILL_LAST).where(
        (F.col("level") == "facility") & F.col("indicator_code").isin("IMM-ZD-OPEN", "IMM-UI-OPEN", "IMM-RECOVERED"))
    return agg.groupBy("period_month", "indicator_code").agg(F.sum("value").cast("long").alias("total"))


def village_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Villages ranked by zero-dose and under-immunised children."""
    agg = _aggregate(_w(spark, data_dir)).where(F.col("level") == "village")
    code = F.col("indicator_code")
    per_village = agg.groupBy("location_id").agg(
        F.max("location_name").alias("location_name"),
        F.coalesce(F.max(F.when(code == "IMM-ZD-OPEN", F.col("value"))), F.lit(0)).cast("long").alias("zero_dose"),
        F.coalesce(F.max(F.when(code == "IMM-UI-OPEN", F.col("value"))), F.lit(0)).cast("long").alias("under_immunised"),
    )
    order = [F.desc("zero_dose"), F.desc("under_immunised"), "location_id"]
    return ranked(per_village, order).withColumn("rank", F.col("rank").cast("int"))


def top_facilities(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` facilities with the most zero-dose children."""
    agg = _aggregate(_w(spark, data_dir)).where((F.col("level") == "facility") & (F.col("indicator_code") == "IMM-ZD-OPEN"))
    top = agg.orderBy(F.col("value").desc(), F.col("location_id").asc()).limit(k)
    order = Window.orderBy(F.col("zero_dose").desc(), F.col("location_id").asc())
    return top.select("location_id", "location_name", F.col("value").cast("long").alias("zero_dose")).withColumn(
        "rank", F.row_number().over(order).cast("int")).select("rank", "location_id", "location_name", "zero_dose")


def _recovery_sql() -> str:
    from healthloom.plans.jobs import IMMUNIZATION_DOSES_SQL, IMMUNIZATION_STATUS_SQL

    return f"""
WITH doses AS (SELECT * FROM ({IMMUNIZATION_DOSES_SQL})),
status AS (SELECT * FROM ({IMMUNIZATION_STATUS_SQL})),
december AS (SELECT * FROM doses WHERE administered_date >= DATE '2025-12-01' AND administered_date < DATE '2026-01-01'),
recovered AS (
  SELECT DISTINCT d.patient_id FROM december d
  WHERE d.programme IN ('child_immunization', 'malaria_vaccine')
    AND d.patient_id IN (SELECT patient_id FROM status WHERE period_start = DATE '2025-11-01' AND is_zero_dose)
)
SELECT questionnaire_response_id, source_link_id, vaccine_name, patient_id, administered_date, programme
FROM december WHERE patient_id IN (SELECT patient_id FROM recovered)
"""


# Every December dose of children recovered from zero-dose, from the independent dose and status queries.
RECOVERY_DOSES_SQL = _recovery_sql()

def _uptake_sql() -> str:
    from healthloom.plans.jobs import IMMUNIZATION_DOSES_SQL

    return f"""
SELECT patient_id, min(administered_date) AS first_date FROM ({IMMUNIZATION_DOSES_SQL})
WHERE patient_id IS NOT NULL AND replace(vaccine_name, '_', '-') = 'DPT-HepB Hib 1 at 6 weeks Vaccine'
GROUP BY 1 HAVING min(administered_date) BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
"""


# Children whose first record of DPT-HepB-Hib 1 falls in the last quarter of 2025, from the independent dose query.
DOSE_UPTAKE_SQL = _uptake_sql()
