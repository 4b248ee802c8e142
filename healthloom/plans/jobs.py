"""Warehouse jobs over one folder of landed tables.

Each public function takes ``(spark, data_dir)`` and returns the table the job
produces as a DataFrame; jobs that maintain stored tables write them under the
warehouse folder (see ``healthloom.runtime.warehouse_dir``) and return what
they stored.  Reporting dates and periods are keyword arguments with the
defaults of the standard monthly run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthloom import settings
from healthloom.functions.fhir import utc_time
from healthloom.operators import storage
from healthloom.plans.warehouse import DEFAULT_AS_OF, Warehouse
from healthloom.runtime import kept_dir, prepare_session
from healthloom.sources import raw
from healthloom.sources import schemas

STATUS_PERIODS = ((dt.date(2025, 11, 1), dt.date(2025, 12, 1)), (dt.date(2025, 12, 1), dt.date(2026, 1, 1)))
REPORT_MONTH = (dt.date(2025, 12, 1), dt.date(2026, 1, 1))
BACKFILL_FIRST = dt.date(2023, 9, 1)
BACKFILL_LAST = dt.date(2025, 12, 1)


def _current_rows_sql(table: str) -> str:
    """DuckDB SQL selecting the current version of each resource of a raw table (for the independent check queries)."""
    return f"""
SELECT resource FROM (
  SELECT resource, row_number() OVER (
      PARTITION BY json_extract_string(resource, '$.id')
      ORDER BY _airbyte_extracted_at DESC,
               CASE WHEN regexp_matches(json_extract_string(resource, '$.meta.lastUpdated'), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                    THEN TRY_CAST(json_extract_string(resource, '$.meta.lastUpdated') AS TIMESTAMPTZ) END DESC NULLS LAST,
               _airbyte_raw_id DESC) AS rn
  FROM {table}
  WHERE json_extract_string(resource, '$.id') IS NOT NULL AND trim(json_extract_string(resource, '$.id')) <> ''
) WHERE rn = 1"""


def _w(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> Warehouse:
    """The session's shared warehouse over ``data_dir`` (dimensions and facts built once)."""
    return Warehouse.shared(spark, data_dir, as_of=as_of)


def publish(spark: SparkSession, data_dir: str, tables: dict[str, DataFrame], table_dir: str | None = None) -> dict[str, DataFrame]:
    """Write tables as new snapshots, to which their readers switch in one step; returns the stored tables."""
    root = table_dir or kept_dir(spark, "warehouse", data_dir)
    return {name: storage.VersionedTable(spark, f"{root}/{name}").commit(df) for name, df in tables.items()}


# ---------------------------------------------------------------------------
# Sources and table maintenance
# ---------------------------------------------------------------------------


def resource_scan_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every resource in every raw table."""
    _w(spark, data_dir)
    return raw.resource_scan_latest(spark, data_dir)


def typed_value_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly cast birth date, death time, active and deceased flag of each current patient."""
    from healthloom.operators.clients import typed_patient_values

    return typed_patient_values(_w(spark, data_dir).current("patient"))


def resource_reference_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reference between current resources, typed by source and target."""
    from healthloom.operators.facts import reference_edges

    _w(spark, data_dir)
    current = raw.resource_scan_latest(spark, data_dir).withColumn(
        "refs", F.from_json("resource", schemas.REFERENCE_FIELDS))
    return reference_edges(current)


def location_seed_import(spark: SparkSession, data_dir: str, run_time: dt.datetime | None = None,
                         table_dir: str | None = None) -> DataFrame:
    """Load the mapping sheet into the seed table, keeping rejected rows with a reason."""
    w = _w(spark, data_dir)
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    root = table_dir or kept_dir(spark, "location_seed", data_dir)
    from healthloom.operators.locations import merge_seed

    accepted, rejected = w.seed_split
    seed_table = storage.VersionedTable(spark, f"{root}/seed_locations")
    storage.VersionedTable(spark, f"{root}/seed_rejects").commit(
        rejected.withColumn("rejected_at", F.lit(run_time).cast("timestamp")))
    return seed_table.commit(merge_seed(accepted, seed_table.read(), run_time))


def incremental_watermark_scan(spark: SparkSession, data_dir: str, source: str = "observation",
                               stored_watermark: dt.datetime | None = dt.datetime(2025, 12, 15),
                               table_dir: str | None = None) -> DataFrame:
    """Raw rows extracted since the stored watermark minus one day; the watermark moves after the load.

    The selected rows are loaded (written to the source's landing copy), and
    only then is the source's watermark advanced to the largest extraction
    time read.  A failed load is recorded and leaves the watermark in place.
    ``stored_watermark`` sets the watermark to start from; with None the scan
    resumes where the last one ended.
    """
    _w(spark, data_dir)
    root = table_dir or kept_dir(spark, "incremental_scan", data_dir)
    store = storage.WatermarkStore(spark, f"{root}/watermarks")
    if stored_watermark is not None:
        store.rewind(source, spark.range(1).select(utc_time(stored_watermark).alias("watermark")))
    rows = incremental_scan(spark, data_dir, source, store)
    try:
        loaded = storage.VersionedTable(spark, f"{root}/landing/{source}").commit(rows)
    except Exception as exc:
        store.record_failure(source, str(exc))
        raise
    store.advance(source, loaded.agg(F.max("_airbyte_extracted_at").alias("watermark")))
    return loaded


def incremental_scan(spark: SparkSession, data_dir: str, source: str, store: storage.WatermarkStore,
                     overlap_days: int = 1) -> DataFrame:
    """Rows of ``raw_<source>`` at or after the stored watermark minus the overlap (all without one).

    The stored watermark is a single value, read once so that the cutoff is a
    literal the Parquet scan can push down.
    """
    mark = store.watermark_column(source).agg(F.max("watermark").cast("string").alias("w")).first()["w"]
    return raw.incremental_rows(raw.read_raw(spark, data_dir, source), mark, overlap_days)


def snapshot_history_append(spark: SparkSession, data_dir: str, snapshot_month: dt.date = dt.date(2025, 12, 1),
                            table_dir: str | None = None) -> DataFrame:
    """Stamp the patient dimension with its month and add it to the history, replacing that month."""
    w = _w(spark, data_dir)
    root = table_dir or kept_dir(spark, "patient_history", data_dir)
    history = storage.VersionedTable(spark, f"{root}/dim_patients_history", partition_by=("snapshot_month",))
    snap = w.dim_patients.select(
        F.lit(snapshot_month).cast("date").alias("snapshot_month"), "patient_id", "household_id", "location_id",
        "age_group", "is_deceased")
    stored = history.commit(storage.overwrite_periods(history.read(), snap, "snapshot_month", [snapshot_month]))
    return stored.select(*snap.columns)


def status_retention_purge(spark: SparkSession, data_dir: str, keep_from: dt.date | None = dt.date(2025, 10, 1),
                           as_of: dt.date = dt.date(2025, 12, 31), table_dir: str | None = None) -> DataFrame:
    """Store four months in the row-level status, drop its periods before ``keep_from``; rows left per period.

    This is the table that ``immunization_status_refresh`` keeps.
    """
    from healthloom.operators.immunization import STATUS_COLUMNS, month_periods

    w = _w(spark, data_dir)
    root = table_dir or kept_dir(spark, "immunization_status", data_dir)
    table = storage.PartedTable(spark, f"{root}/fact_immunization_status", F.col("period_start"))
    periods = month_periods(dt.date(2025, 9, 1), dt.date(2025, 12, 1))
    table.replace(w.immunization_status(periods).select(*STATUS_COLUMNS), [str(start) for start, _ in periods])
    kept = table.drop_parts(table.parts_before(keep_from or storage.quarter_start(as_of)))
    return kept.groupBy("period_start").agg(F.count(F.lit(1)).alias("row_count"))


# ---------------------------------------------------------------------------
# Geography and workforce
# ---------------------------------------------------------------------------


# The jurisdiction tree with its own DHIS2 mapping, computed independently in DuckDB.
LOCATION_TREE_SQL = f"""
WITH RECURSIVE locs AS (
  SELECT json_extract_string(resource, '$.id') AS location_id,
         json_extract_string(resource, '$.name') AS location_name,
         CASE WHEN strpos(json_extract_string(resource, '$.partOf.reference'), '/') > 0
              THEN nullif(split_part(json_extract_string(resource, '$.partOf.reference'), '/', 2), '')
              ELSE nullif(trim(json_extract_string(resource, '$.partOf.reference')), '') END AS parent_location_id,
         coalesce(json_extract_string(resource, '$.type[0].coding[0].code'), '') <> 'PTRES' AS is_jurisdiction
  FROM ({_current_rows_sql('raw_location')})
),
edges AS (SELECT * FROM locs WHERE is_jurisdiction),
walk(location_id, location_name, parent_location_id, depth, id_path, name_path) AS (
  SELECT location_id, location_name, parent_location_id, 1, [location_id], [location_name]
  FROM edges WHERE parent_location_id IS NULL
  UNION ALL
  SELECT e.location_id, e.location_name, e.parent_location_id, w.depth + 1,
         list_append(w.id_path, e.location_id), list_append(w.name_path, e.location_name)
  FROM walk w JOIN edges e ON e.parent_location_id = w.location_id
  WHERE NOT list_contains(w.id_path, e.location_id)
),
seed AS (
  SELECT trim(location_id) AS location_id, nullif(trim(reporting_facility_name), '') AS reporting_facility_name,
         nullif(trim(reporting_dhis2_orgunit_uid), '') AS reporting_dhis2_orgunit_uid,
         coalesce(lower(nullif(trim(is_active), '')), 'active') AS is_active,
         nullif(trim(location_name), '') AS n1, nullif(trim(region_name), '') AS n2, nullif(trim(district_name), '') AS n3,
         nullif(trim(county_name), '') AS n4, nullif(trim(subcounty_name), '') AS n5, nullif(trim(parish_name), '') AS n6,
         nullif(trim(health_facility_name), '') AS n7, nullif(trim(village_name), '') AS n8, nullif(trim(notes), '') AS n9
  FROM location_mapping_seed
  WHERE nullif(trim(location_id), '') IS NOT NULL
),
seed_ok AS (
  SELECT location_id, max(reporting_facility_name) AS reporting_facility_name,
         max(reporting_dhis2_orgunit_uid) AS reporting_dhis2_orgunit_uid, max(is_active) AS is_active
  FROM (SELECT DISTINCT * FROM seed) GROUP BY location_id HAVING count(*) = 1
)
SELECT w.location_id, w.location_name, w.parent_location_id, w.depth, w.id_path, w.name_path,
       NOT EXISTS (SELECT 1 FROM edges c WHERE c.parent_location_id = w.location_id) AS is_leaf,
       CASE WHEN s.is_active = 'active' THEN s.reporting_facility_name END AS reporting_facility_name,
       CASE WHEN s.is_active = 'active' THEN s.reporting_dhis2_orgunit_uid END AS reporting_dhis2_orgunit_uid
FROM walk w LEFT JOIN seed_ok s ON s.location_id = w.location_id AND s.reporting_dhis2_orgunit_uid IS NOT NULL
"""


def location_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reachable jurisdictions with id and name paths, depth, leaf flag and own DHIS2 mapping."""
    return _w(spark, data_dir).location_tree


def location_dimension_refresh(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Publish staged locations and the location dimension; the dimension.

    It has seven named levels, the reporting facility, its UID and the mapping level.
    """
    from healthloom.operators.locations import DIM_LOCATION_COLUMNS

    w = _w(spark, data_dir)
    tables = publish(spark, data_dir, {"stg_locations": w.stg_locations, "dim_locations": w.dim_locations}, table_dir)
    return tables["dim_locations"].select(*DIM_LOCATION_COLUMNS)


def dim_organization_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per organization affiliation and covered location."""
    return _w(spark, data_dir).dim_organization_affiliations


def location_affiliation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active affiliation count and flag of every dimension location."""
    return _w(spark, data_dir).location_affiliation_counts


def workforce_dimension_refresh(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Publish the workforce tables; practitioner assignments through care teams and organizations to locations."""
    w = _w(spark, data_dir)
    return publish(spark, data_dir, {
        "stg_practitioners": w.stg_practitioners,
        "stg_practitioner_roles": w.stg_practitioner_roles,
        "stg_care_teams": w.stg_care_teams,
        "bridge_care_team_members": w.bridge_care_team_members,
        "dim_organization_affiliations": w.dim_organization_affiliations,
        "location_affiliation_counts": w.location_affiliation_counts,
        "dim_practitioner_assignments": w.practitioner_assignments,
    }, table_dir)["dim_practitioner_assignments"]


def bridge_care_team_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Care team membership, one row per team and practitioner or role member."""
    return _w(spark, data_dir).bridge_care_team_members


def stg_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations known to the warehouse, from the references that name them."""
    return _w(spark, data_dir).stg_organizations


# ---------------------------------------------------------------------------
# Clients
# ---------------------------------------------------------------------------


# Household, location, deceased flag and age in days of each patient, computed independently in DuckDB.
CLIENT_HOUSEHOLD_LOCATION_SQL = f"""
WITH patients AS (
  SELECT json_extract_string(resource, '$.id') AS patient_id, resource
  FROM ({_current_rows_sql('raw_patient')})
),
groups AS (
  SELECT json_extract_string(resource, '$.id') AS household_id, resource,
         (SELECT max(_airbyte_extracted_at) FROM raw_group g
           WHERE json_extract_string(g.resource, '$.id') = json_extract_string(c.resource, '$.id')) AS extracted_at
  FROM ({_current_rows_sql('raw_group')}) c
  WHERE json_extract_string(resource, '$.code.coding[0].code') = '35359004'
    AND lower(coalesce(trim(json_extract_string(resource, '$.active')), 'true')) NOT IN ('false','f','no','n','0')
),
links AS (
  SELECT g.household_id, g.extracted_at,
         CASE WHEN strpos(json_extract_string(g.resource, '$.managingEntity.reference'), '/') > 0
              THEN nullif(split_part(json_extract_string(g.resource, '$.managingEntity.reference'), '/', 2), '')
              ELSE nullif(trim(json_extract_string(g.resource, '$.managingEntity.reference')), '') END AS location_id,
         split_part(json_extract_string(m, '$.entity.reference'), '/', 2) AS patient_id,
         lower(trim(coalesce(json_extract_string(m, '$.inactive'), ''))) IN ('true','t','yes','y','1') AS inactive
  FROM groups g, unnest(CAST(json_extract(g.resource, '$.member') AS JSON[])) AS t(m)
  WHERE split_part(json_extract_string(m, '$.entity.reference'), '/', 1) = 'Patient'
    AND strpos(json_extract_string(m, '$.entity.reference'), '/') > 0
),
active_links AS (
  SELECT household_id, patient_id, any_value(extracted_at) AS extracted_at, any_value(location_id) AS location_id
  FROM links GROUP BY 1, 2 HAVING bool_or(NOT inactive)
),
chosen AS (
  SELECT patient_id, household_id, location_id FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY extracted_at DESC, household_id) AS rn FROM active_links
  ) WHERE rn = 1
)
SELECT p.patient_id, c.household_id,
       coalesce(c.location_id, json_extract_string(list_filter(
           CAST(json_extract(p.resource, '$.meta.tag') AS JSON[]),
           lambda t: json_extract_string(t, '$.system') = '{settings.TAG_SYSTEM_PREFIX}{settings.TAG_LOCATION}')[1], '$.code'))
           AS location_id
FROM patients p LEFT JOIN chosen c USING (patient_id)
"""


# Name, phone, ages and band of each patient at 2026-01-01, computed independently in DuckDB.
CLIENT_PROFILE_SQL = f"""
WITH p AS (
  SELECT json_extract_string(resource, '$.id') AS patient_id, resource,
         CASE WHEN regexp_matches(trim(json_extract_string(resource, '$.birthDate')), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(substr(trim(json_extract_string(resource, '$.birthDate')), 1, 10) AS DATE) END AS birth_date
  FROM ({_current_rows_sql('raw_patient')})
),
named AS (
  SELECT patient_id, birth_date,
         nullif(trim(concat_ws(' ',
           CASE WHEN json_type(json_extract(resource, '$.name[0].prefix')) = 'ARRAY'
                THEN json_extract_string(resource, '$.name[0].prefix[0]')
                ELSE json_extract_string(resource, '$.name[0].prefix') END,
           json_extract_string(resource, '$.name[0].given[0]'), json_extract_string(resource, '$.name[0].given[1]'),
           json_extract_string(resource, '$.name[0].family'))), '') AS full_name,
         coalesce(
           json_extract_string(list_filter(CAST(json_extract(resource, '$.telecom') AS JSON[]),
             lambda t: json_extract_string(t, '$.use') = 'mobile' AND trim(json_extract_string(t, '$.value')) <> '')[1], '$.value'),
           json_extract_string(list_filter(CAST(json_extract(resource, '$.telecom') AS JSON[]),
             lambda t: json_extract_string(t, '$.use') = 'home' AND trim(json_extract_string(t, '$.value')) <> '')[1], '$.value'),
           json_extract_string(list_filter(CAST(json_extract(resource, '$.telecom') AS JSON[]),
             lambda t: json_extract_string(t, '$.use') = 'other' AND trim(json_extract_string(t, '$.value')) <> '')[1], '$.value')
         ) AS phone
  FROM p
),
aged AS (
  SELECT *, CAST(DATE '2026-01-01' - birth_date AS INTEGER) AS age_days,
         CAST(date_part('year', age(TIMESTAMP '2026-01-01', CAST(birth_date AS TIMESTAMP))) * 12
              + date_part('month', age(TIMESTAMP '2026-01-01', CAST(birth_date AS TIMESTAMP))) AS INTEGER) AS age_months
  FROM named
)
SELECT patient_id, full_name, phone, age_days, age_months, CAST(trunc(age_months / 12) AS INTEGER) AS age_years,
       CASE WHEN birth_date IS NULL THEN 'unknown' WHEN age_days < 30 THEN 'under_1_month'
            WHEN age_months < 2 THEN 'under_2_months' WHEN age_months / 12 < 1 THEN 'under_1'
            WHEN trunc(age_months / 12) BETWEEN 1 AND 4 THEN '1_to_4' WHEN trunc(age_months / 12) BETWEEN 5 AND 10 THEN '5_to_10'
            WHEN trunc(age_months / 12) BETWEEN 11 AND 19 THEN '11_to_19' WHEN trunc(age_months / 12) BETWEEN 20 AND 24 THEN '20_to_24'
            WHEN trunc(age_months / 12) > 24 THEN 'over_24' ELSE 'unknown' END AS age_group
FROM aged
"""


def client_dimension_refresh(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Publish patients and households; the patient dimension as of the reporting date."""
    from healthloom.operators.clients import CLIENT_DIMENSION_COLUMNS

    w = _w(spark, data_dir)
    tables = publish(spark, data_dir, {
        "stg_patients": w.stg_patients, "bridge_household_members": w.bridge_household_members,
        "dim_households": w.dim_households, "dim_patients": w.dim_patients}, table_dir)
    return tables["dim_patients"].select(*CLIENT_DIMENSION_COLUMNS)


def dim_households(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Publish household members and households; households with location, active members and reporting facility."""
    w = _w(spark, data_dir)
    return publish(spark, data_dir, {"bridge_household_members": w.bridge_household_members, "dim_households": w.dim_households},
                   table_dir)["dim_households"]


# ---------------------------------------------------------------------------
# Clinical facts, catalogues and programmes
# ---------------------------------------------------------------------------


def load_new_rows(spark: SparkSession, data_dir: str, source: str, handler, store: storage.WatermarkStore) -> bool:
    """Give ``handler`` the rows of a raw table that its stored tables lack; whether there were any.

    These are the rows of files that have landed since the last load, however
    old the rows are.  If a loaded file has changed or gone, everything is
    loaded anew.  The files and the watermark are recorded after the write, so a
    load that was stopped starts again with the same files.
    """
    listed, loaded = raw.landed_files(spark, data_dir, f"raw_{source}"), store.files(source).read()
    anew = loaded is None or not loaded.join(listed, list(raw.FILE_COLUMNS), "left_anti").isEmpty()
    if anew:
        rows = raw.read_raw(spark, data_dir, source)
    else:
        new = [r["path"] for r in listed.join(loaded, list(raw.FILE_COLUMNS), "left_anti").collect()]
        if not new:
            return False
        rows = raw.read_files(spark, new)
    try:
        handler(rows, anew=anew)
    except Exception as exc:
        store.record_failure(source, str(exc))
        raise
    store.advance(source, rows.agg(F.max("_airbyte_extracted_at").alias("watermark")), listed)
    return True


def program_facts_incremental_load(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                                   buckets: int = 8) -> DataFrame:
    """Bring the stored condition, flag, observation and component facts up to date; the observations.

    Rows are merged by resource id, the newest version wins, and each source's
    watermark moves after its tables are written, so a load that was stopped
    resumes there.  ``buckets`` is how many parts each table has, and must stay
    the same from its first load on.
    """
    from healthloom.operators.facts import OBSERVATION_COLUMNS
    from healthloom.streaming.loads import StagedUpsert

    prepare_session(spark)
    root = table_dir or kept_dir(spark, "program_facts", data_dir)
    store = storage.WatermarkStore(spark, f"{root}/watermarks")
    loads = {source: StagedUpsert(spark, root, source, buckets) for source in ("condition", "flag", "observation")}
    for source, handler in loads.items():
        load_new_rows(spark, data_dir, source, handler, store)
    return loads["observation"].result().select(*OBSERVATION_COLUMNS)


def fact_observation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the current version of each observation."""
    return _w(spark, data_dir).fact_observation_components


def fact_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each encounter: who, where, class, type, service, reason, period and tags."""
    from healthloom.operators import facts

    return facts.fact_encounters(_w(spark, data_dir).current("encounter"))


def patient_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every recorded version of each patient with its time span and a flag for the current one."""
    from healthloom.operators import clients

    deliveries = raw.with_header(_w(spark, data_dir).raw("patient"))
    return clients.patient_history(raw.parse(deliveries, "patient"))


def caregiver_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and first phone of every caregiver who is linked to a patient."""
    from healthloom.operators import clients

    return clients.caregiver_contacts(_w(spark, data_dir).current("related_person"))


def fact_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition facts with derived active flag, start and end."""
    from healthloom.operators.facts import CONDITION_COLUMNS

    return _w(spark, data_dir).fact_conditions.select(*CONDITION_COLUMNS)


def fact_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag facts routed to patient or group."""
    from healthloom.operators.facts import FLAG_COLUMNS

    return _w(spark, data_dir).fact_flags.select(*FLAG_COLUMNS)


def code_catalogue_refresh(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Code catalogues of conditions, flags, observations and components; reviews in the stored ones are kept."""
    root = table_dir or kept_dir(spark, "code_catalogues", data_dir)
    table = storage.VersionedTable(spark, f"{root}/code_catalogues")
    return table.commit(_w(spark, data_dir).refreshed_catalogues(table.read()))


def top_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most-used codes of each catalogue."""
    from healthloom.operators.codes import top_codes as rank

    return rank(_w(spark, data_dir).code_catalogues, 100)


def patient_program_status_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven programme flags with latest dates for every patient."""
    return _w(spark, data_dir).programme_status


# Patients per programme, computed independently in DuckDB from current patients, conditions and flags.
PROGRAMME_HEADCOUNT_SQL = f"""
WITH patients AS (SELECT DISTINCT json_extract_string(resource, '$.id') AS patient_id
                  FROM ({_current_rows_sql('raw_patient')})),
conditions AS (
  SELECT split_part(json_extract_string(resource, '$.subject.reference'), '/', 2) AS patient_id,
         json_extract_string(resource, '$.code.coding[0].code') AS code
  FROM ({_current_rows_sql('raw_condition')})
  WHERE split_part(json_extract_string(resource, '$.subject.reference'), '/', 1) = 'Patient'
    AND strpos(json_extract_string(resource, '$.subject.reference'), '/') > 0
    AND coalesce(json_extract_string(resource, '$.clinicalStatus.coding[0].code') IN ('active', 'recurrence', 'relapse'), true)
),
visitors AS (
  SELECT DISTINCT split_part(json_extract_string(resource, '$.subject.reference'), '/', 2) AS patient_id
  FROM ({_current_rows_sql('raw_flag')})
  WHERE split_part(json_extract_string(resource, '$.subject.reference'), '/', 1) = 'Patient'
    AND strpos(json_extract_string(resource, '$.subject.reference'), '/') > 0
    AND json_extract_string(resource, '$.code.coding[0].code') = 'visitor'
    AND json_extract_string(resource, '$.status') = 'active'
)
SELECT (SELECT count(*) FROM patients) AS total_patients,
       (SELECT count(*) FROM patients WHERE patient_id IN (SELECT patient_id FROM visitors)) AS visitor,
       {", ".join(f"(SELECT count(*) FROM patients WHERE patient_id IN (SELECT patient_id FROM conditions WHERE code = '{code}')) AS {name}" for name, code in settings.PROGRAMME_CONDITION_CODES.items())}
"""


def programme_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total patients and the number in each programme."""
    from healthloom.operators.programmes import programme_headcount as count

    return count(_w(spark, data_dir).programme_status)


# ---------------------------------------------------------------------------
# Supply and surveillance
# ---------------------------------------------------------------------------


def supply_surveillance_refresh(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Publish the supply and surveillance tables; stock movements with movement types and read balances.

    Movements are merged into the stored ones by observation, so a rerun adds nothing.
    """
    from healthloom.operators.surveillance import cebs_observation_components as components

    w = _w(spark, data_dir)
    root = table_dir or kept_dir(spark, "warehouse", data_dir)
    stored = storage.VersionedTable(spark, f"{root}/fact_commodity_stock_movements").read()
    return publish(spark, data_dir, {
        "dim_commodities": w.dim_commodities,
        "dim_current_commodity_stock": w.current_stock,
        "fact_commodity_stockout_periods": w.stockout_periods,
        "fact_cebs_observation_components": components(w.current("observation")),
        "fact_cebs_observations": w.cebs_observations,
        "fact_commodity_stock_movements": storage.keyed_upsert(stored, w.stock_movements, ["observation_id"]),
    }, root)["fact_commodity_stock_movements"]


def current_commodity_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest preliminary balance per commodity."""
    return _w(spark, data_dir).current_stock


def commodity_stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity stock-out flags with duration up to the reporting time."""
    return _w(spark, data_dir).stockout_periods


def cebs_observation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of every surveillance report with their display value."""
    from healthloom.operators.surveillance import cebs_observation_components as components

    return components(_w(spark, data_dir).current("observation"))


def cebs_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per surveillance report with key components as columns."""
    return _w(spark, data_dir).cebs_observations


# ---------------------------------------------------------------------------
# Immunization
# ---------------------------------------------------------------------------


def form_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vaccine-related form answers, one row per item at any depth."""
    return _w(spark, data_dir).form_items


# The vaccine schedule as SQL VALUES rows, for the check query below.
_SCHEDULE_VALUES_SQL = ", ".join("('%s','%s',%s,'%s')" % (p, n, "NULL" if a is None else "'%s'" % a, l)
                                 for p, n, a, l, *_ in settings.VACCINE_SCHEDULE)

# Vaccine doses from the immunization forms, extracted independently in DuckDB (recursive item walk).
IMMUNIZATION_DOSES_SQL = f"""
WITH RECURSIVE forms AS (
  SELECT json_extract_string(resource, '$.id') AS form_id, resource,
         json_extract_string(resource, '$.questionnaire') AS questionnaire
  FROM ({_current_rows_sql('raw_questionnaire_response')})
  WHERE json_extract_string(resource, '$.questionnaire') IN ('{"','".join(settings.DEFAULT_FORMS.immunization_forms())}')
     OR lower(resource) LIKE '%vaccine%'
),
items(form_id, item) AS (
  SELECT form_id, unnest(CAST(json_extract(resource, '$.item') AS JSON[])) FROM forms
  UNION ALL
  SELECT form_id, unnest(CAST(json_extract(item, '$.item') AS JSON[])) FROM items WHERE json_extract(item, '$.item') IS NOT NULL
),
flat AS (SELECT form_id, json_extract_string(item, '$.linkId') AS link, item FROM items),
answers AS (
  SELECT form_id,
    max(json_extract_string(item, '$.answer[0].valueString')) FILTER (WHERE link IN ('patient-id','patient-id-hidden')) AS pid,
    max(json_extract_string(item, '$.answer[0].valueDate')) FILTER (WHERE link = 'vaccines-date') AS vdate,
    max(json_extract_string(item, '$.answer[0].valueString')) FILTER (WHERE link = 'vaccine-name') AS sname,
    max(json_extract_string(item, '$.answer[0].valueDate')) FILTER (WHERE link = '{settings.DEFAULT_FORMS.single_dose_date_link}') AS sdate,
    max(json_extract_string(item, '$.answer[0].valueCoding.code')) FILTER (WHERE link = 'received-malaria-vaccine') AS mal,
    max(json_extract_string(item, '$.answer[0].valueBoolean')) FILTER (WHERE link = 'hpv-vaccine-received') AS hrec,
    max(json_extract_string(item, '$.answer[0].valueDate')) FILTER (WHERE link = 'hpv-vaccine-date') AS hdate,
    {", ".join(f"max(json_extract_string(item, '$.answer[0].valueBoolean')) FILTER (WHERE link = 'dose-{n}-received') AS r{n}, max(json_extract_string(item, '$.answer[0].valueDate')) FILTER (WHERE link = 'dose-{n}-date') AS d{n}" for n in range(1,5))}
  FROM flat GROUP BY form_id
),
base AS (
  SELECT f.form_id, f.questionnaire, a.*,
         coalesce(regexp_replace(json_extract_string(f.resource, '$.subject.reference'), '^Patient/', ''), a.pid) AS patient_id
  FROM forms f JOIN answers a USING (form_id)
),
doses AS (
  SELECT b.form_id, 'child_immunization_record_all' AS source_form, fl.link AS source_link_id,
         json_extract_string(ans, '$.valueReference.display') AS vaccine_name, b.patient_id, b.vdate AS d
  FROM flat fl JOIN base b USING (form_id), unnest(CAST(json_extract(fl.item, '$.answer') AS JSON[])) AS t(ans)
  WHERE b.questionnaire = '{settings.FORM_RECORD_ALL}' AND fl.link LIKE 'selected-vaccines-%'
  UNION ALL
  SELECT form_id, 'child_immunization_single', 'vaccine-name', sname, patient_id, sdate FROM base
  WHERE questionnaire IS NOT NULL AND questionnaire <> '{settings.FORM_RECORD_ALL}'
  {" ".join(f"UNION ALL SELECT form_id, 'malaria_vaccine_record', 'dose-{n}-date', 'Malaria Vaccine Dose {n}', patient_id, d{n} FROM base WHERE questionnaire = '{settings.FORM_MALARIA}' AND mal = 'yes' AND lower(trim(r{n})) IN ('true','t','yes','y','1')" for n in range(1,5))}
  UNION ALL
  SELECT form_id, 'hpv_vaccine_record', 'hpv-vaccine-date', 'HPV Vaccine', patient_id, hdate FROM base
  WHERE questionnaire = '{settings.FORM_HPV}' AND lower(trim(hrec)) IN ('true','t','yes','y','1')
),
valid AS (
  SELECT DISTINCT form_id, source_form, source_link_id, vaccine_name, patient_id,
         CASE WHEN regexp_matches(trim(d), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(substr(trim(d), 1, 10) AS DATE) END AS administered_date
  FROM doses WHERE vaccine_name IS NOT NULL
),
schedule(programme, vaccine_name, antigen_group, dose_label) AS (VALUES {_SCHEDULE_VALUES_SQL})
SELECT v.form_id AS questionnaire_response_id, v.source_form, v.source_link_id, v.vaccine_name, v.patient_id,
       v.administered_date, coalesce(s.programme, 'unknown') AS programme, s.antigen_group, coalesce(s.dose_label, '') AS dose_label
FROM valid v LEFT JOIN schedule s ON s.vaccine_name = replace(v.vaccine_name, '_', '-')
WHERE v.administered_date IS NOT NULL
"""


def immunization_facts_refresh(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                               buckets: int = 8) -> DataFrame:
    """Bring the stored vaccine doses up to date with new and changed forms; all doses.

    All doses of a changed form are replaced, and the form watermark moves after the write.
    """
    from healthloom.streaming.loads import DoseUpsert

    w = _w(spark, data_dir)
    root = table_dir or kept_dir(spark, "immunization_facts", data_dir)
    handler = DoseUpsert(spark, root, w.stg_patients.select("patient_id", "birth_date"), w.forms, buckets)
    load_new_rows(spark, data_dir, "questionnaire_response", handler, storage.WatermarkStore(spark, f"{root}/watermarks"))
    return handler.result()


# The full schedule as SQL VALUES rows (programme, name, antigen, label, number, due, latest, FIC).
_FULL_SCHEDULE_VALUES_SQL = ", ".join(
    "('%s','%s','%s','%s',%d,%s,%s,%s)" % (p, n, a, lbl, num, "NULL" if due is None else due,
                                          "NULL" if late is None else late, "true" if fic else "false")
    for p, n, a, lbl, num, due, late, fic in settings.VACCINE_SCHEDULE)

def _status_sql(periods, zero_basis_programmes) -> str:
    """DuckDB status rows for the given periods; zero-dose looks at doses of ``zero_basis_programmes``."""
    period_rows = ", ".join(f"(DATE '{s}', DATE '{e}')" for s, e in periods)
    basis = ", ".join(f"'{p}'" for p in zero_basis_programmes)
    return f"""
WITH doses AS (SELECT * FROM ({IMMUNIZATION_DOSES_SQL})),
patients AS (
  SELECT json_extract_string(resource, '$.id') AS patient_id,
         json_extract_string(resource, '$.gender') AS gender,
         CASE WHEN regexp_matches(trim(json_extract_string(resource, '$.birthDate')), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(substr(trim(json_extract_string(resource, '$.birthDate')), 1, 10) AS DATE) END AS birth_date,
         CASE WHEN lower(trim(json_extract_string(resource, '$.active'))) IN ('false','f','no','n','0') THEN false ELSE true END AS is_active,
         coalesce(CASE WHEN lower(trim(json_extract_string(resource, '$.deceasedBoolean'))) IN ('true','t','yes','y','1') THEN true
                       WHEN lower(trim(json_extract_string(resource, '$.deceasedBoolean'))) IN ('false','f','no','n','0') THEN false END,
                  regexp_matches(trim(json_extract_string(resource, '$.deceasedDateTime')), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  AND TRY_CAST(substr(trim(json_extract_string(resource, '$.deceasedDateTime')), 1, 10) AS DATE) IS NOT NULL
                  AND TRY_CAST(trim(json_extract_string(resource, '$.deceasedDateTime')) AS TIMESTAMPTZ) IS NOT NULL,
                  false) AS is_deceased
  FROM ({_current_rows_sql('raw_patient')})
),
cohort AS (SELECT * FROM patients WHERE birth_date IS NOT NULL AND is_active AND NOT is_deceased),
periods(period_start, period_end) AS (VALUES {period_rows}),
schedule(programme, vaccine_name, antigen_group, dose_label, dose_number, due_days, latest_days, fic_required)
  AS (VALUES {_FULL_SCHEDULE_VALUES_SQL}),
firsts AS (SELECT patient_id, replace(vaccine_name, '_', '-') AS vaccine, min(administered_date) AS first_date
           FROM doses WHERE patient_id IS NOT NULL GROUP BY 1, 2),
basis AS (SELECT patient_id, min(administered_date) AS first_under5 FROM doses
          WHERE patient_id IS NOT NULL AND programme IN ({basis}) GROUP BY 1),
expected AS (
  SELECT p.period_start, p.period_end, c.patient_id, s.*,
         CAST(c.birth_date + s.due_days AS DATE) AS due_date, CAST(c.birth_date + s.latest_days AS DATE) AS latest_date,
         CASE WHEN f.first_date < p.period_end THEN f.first_date END AS received_date,
         b.first_under5
  FROM cohort c CROSS JOIN periods p JOIN schedule s
    ON (s.programme <> 'hpv_vaccine' AND c.birth_date > p.period_end - INTERVAL 5 YEAR)
    OR (s.programme = 'hpv_vaccine' AND lower(coalesce(c.gender, '')) IN ('female', 'f')
        AND date_part('year', age(CAST(p.period_end AS TIMESTAMP), CAST(c.birth_date AS TIMESTAMP))) BETWEEN 9 AND 19)
  LEFT JOIN firsts f ON f.patient_id = c.patient_id AND f.vaccine = s.vaccine_name
  LEFT JOIN basis b ON b.patient_id = c.patient_id
),
flagged AS (
  SELECT *, coalesce(due_date < period_end, false) AS is_due FROM expected
),
fic AS (
  SELECT period_start, patient_id,
         coalesce(bool_and(received_date IS NOT NULL) FILTER (WHERE programme = 'child_immunization' AND fic_required AND is_due), false) AS is_fic
  FROM flagged GROUP BY 1, 2
)
SELECT f.period_start, f.patient_id, f.vaccine_name, f.programme, f.antigen_group, f.dose_label, f.due_date, f.latest_date,
       f.received_date, f.is_due, coalesce(f.received_date > f.latest_date, false) AS is_late,
       CASE WHEN f.is_due AND f.received_date IS NULL THEN CAST(f.period_end - f.due_date AS INTEGER) END AS days_overdue,
       f.is_due AND f.received_date IS NULL AS is_under_immunised,
       f.programme <> 'hpv_vaccine' AND (f.first_under5 IS NULL OR f.first_under5 >= f.period_end) AS is_zero_dose,
       coalesce(f.received_date >= f.period_start AND f.received_date < f.period_end, false) AS received_this_period,
       x.is_fic,
       CASE WHEN f.due_date IS NULL THEN 'eligible' WHEN NOT f.is_due THEN 'not_due'
            WHEN f.received_date IS NOT NULL THEN 'received' ELSE 'due_missing' END AS follow_up_status
FROM flagged f JOIN fic x USING (period_start, patient_id)
"""


# Row-level status for the two standard periods, computed independently in DuckDB.
IMMUNIZATION_STATUS_SQL = _status_sql(STATUS_PERIODS, (settings.CHILD_PROGRAMME, settings.MALARIA_PROGRAMME))


def immunization_status_refresh(spark: SparkSession, data_dir: str, periods=STATUS_PERIODS,
                                table_dir: str | None = None) -> DataFrame:
    """Row-level status per period, patient and expected dose: the periods given.

    They replace the same periods of the stored status; those more than two
    months before the newest leave it.
    """
    from healthloom.operators.immunization import STATUS_COLUMNS

    w = _w(spark, data_dir)
    table = storage.PartedTable(spark, f"{table_dir or kept_dir(spark, 'immunization_status', data_dir)}/fact_immunization_status",
                                F.col("period_start"))
    starts = [start for start, _ in periods]
    table.replace(w.immunization_status(list(periods)).select(*STATUS_COLUMNS), [str(start) for start in starts])
    newest = max(starts)
    months = 12 * newest.year + newest.month - 1 - 2
    table.drop_parts(set(table.parts_before(dt.date(months // 12, months % 12 + 1, 1))) - {str(start) for start in starts})
    return table.read([str(start) for start in starts]).select(*STATUS_COLUMNS)


# Stricter zero-dose list from the independent status query.
ZERO_DOSE_PENTA1_SQL = f"""
SELECT period_start, patient_id, due_date, days_overdue FROM ({IMMUNIZATION_STATUS_SQL})
WHERE vaccine_name = 'DPT-HepB Hib 1 at 6 weeks Vaccine' AND is_due AND received_date IS NULL
"""


def zero_dose_penta1(spark: SparkSession, data_dir: str, periods=STATUS_PERIODS) -> DataFrame:
    """Children whose first DPT-HepB-Hib dose is due and not received."""
    status = _w(spark, data_dir).immunization_status(list(periods))
    return status.where(
        (F.col("vaccine_name") == "DPT-HepB Hib 1 at 6 weeks Vaccine") & F.col("is_due")
        & F.col("received_date").isNull()
    ).select("period_start", "patient_id", "due_date", "days_overdue")


def _aggregate_sql(periods) -> str:
    """DuckDB monthly aggregate: coverage per dose and four KPIs at six levels (aggregate rule set)."""
    anchors = ", ".join(f"'{a}'" for a in settings.LOCATION_ANCHORS)
    levels = (("district", "district_id", "district_name"), ("subcounty", "subcounty_id", "subcounty_name"),
              ("parish", "parish_id", "parish_name"), ("facility", "facility_id", "facility_name"),
              ("village", "village_id", "village_name"))
    fan = " UNION ALL ".join(
        ["SELECT 'national' AS level, 'national' AS location_id, 'national' AS location_name, * FROM pd"]
        + [f"SELECT '{lvl}', coalesce({i}, 'unknown'), {n}, * FROM pd" for lvl, i, n in levels])
    fan_patients = fan.replace("FROM pd", "FROM pp")
    return f"""
WITH status AS (SELECT * FROM ({_status_sql(periods, (settings.CHILD_PROGRAMME,))})),
tree AS (SELECT * FROM ({LOCATION_TREE_SQL})),
cut AS (
  SELECT *, list_position(list_transform(name_path, lambda n: list_contains([{anchors}], lower(trim(n)))), true) AS pos
  FROM tree
),
admin AS (
  SELECT location_id,
         CASE WHEN pos > 0 THEN list_slice(id_path, pos, len(id_path)) END AS ids,
         CASE WHEN pos > 0 THEN list_slice(name_path, pos, len(name_path)) END AS names, location_name
  FROM cut
),
geo AS (
  SELECT location_id, ids[2] AS district_id, names[2] AS district_name, ids[4] AS subcounty_id,
         names[4] AS subcounty_name, ids[5] AS parish_id, names[5] AS parish_name, ids[6] AS facility_id,
         names[6] AS facility_name,
         CASE WHEN len(ids) >= 7 THEN ids[7] ELSE location_id END AS village_id,
         CASE WHEN len(ids) >= 7 THEN names[7] ELSE location_name END AS village_name
  FROM admin
),
homes AS (SELECT * FROM ({CLIENT_HOUSEHOLD_LOCATION_SQL})),
schedule(programme, vaccine_name, antigen_group, dose_label, dose_number, due_days, latest_days, fic_required)
  AS (VALUES {_FULL_SCHEDULE_VALUES_SQL}),
pd AS (
  SELECT s.*, sc.dose_number, g.district_id, g.district_name, g.subcounty_id, g.subcounty_name, g.parish_id,
         g.parish_name, g.facility_id, g.facility_name, g.village_id, g.village_name
  FROM status s JOIN schedule sc USING (vaccine_name)
  LEFT JOIN homes h USING (patient_id) LEFT JOIN geo g ON g.location_id = h.location_id
),
pp AS (
  SELECT period_start, patient_id, any_value(district_id) AS district_id, any_value(district_name) AS district_name,
         any_value(subcounty_id) AS subcounty_id, any_value(subcounty_name) AS subcounty_name,
         any_value(parish_id) AS parish_id, any_value(parish_name) AS parish_name,
         any_value(facility_id) AS facility_id, any_value(facility_name) AS facility_name,
         any_value(village_id) AS village_id, any_value(village_name) AS village_name,
         bool_or(is_zero_dose) AS zd, bool_or(is_under_immunised) AS ui, bool_or(received_this_period) AS rec,
         bool_or(programme = 'child_immunization' AND is_due) AS fic_due, bool_or(is_fic) AS fic
  FROM pd GROUP BY 1, 2
),
cov AS (
  SELECT period_start, level, location_id, max(location_name) AS location_name, programme, antigen_group, dose_label,
         dose_number, count(*) AS eligible, count(*) FILTER (WHERE is_due) AS due,
         count(*) FILTER (WHERE is_due AND received_date IS NOT NULL) AS received,
         count(*) FILTER (WHERE is_due AND received_date IS NULL) AS missed, count(*) FILTER (WHERE is_late) AS late,
         count(*) FILTER (WHERE received_this_period) AS received_this_period
  FROM ({fan}) GROUP BY period_start, level, location_id, programme, antigen_group, dose_label, dose_number
),
kpi AS (
  SELECT period_start, level, location_id, max(location_name) AS location_name, count(*) FILTER (WHERE zd) AS zd,
         count(*) FILTER (WHERE ui) AS ui, count(*) FILTER (WHERE rec) AS rec,
         count(*) FILTER (WHERE fic_due) AS fic_due, count(*) FILTER (WHERE fic) AS fic
  FROM ({fan_patients}) GROUP BY period_start, level, location_id
)
SELECT period_start AS period_month, level, location_id, location_name,
       upper('IMM-COV-' || regexp_replace(programme, '[^a-zA-Z0-9]+', '_', 'g') || '-'
             || regexp_replace(antigen_group, '[^a-zA-Z0-9]+', '_', 'g') || '-' || dose_number) AS indicator_code,
       programme, antigen_group, dose_label, eligible, due, received, missed, late, received_this_period,
       round(100.0 * received / nullif(due, 0), 1) AS value
FROM cov
UNION ALL
SELECT period_start, level, location_id, location_name, code, NULL, NULL, NULL, 0, d, r, 0, 0, 0, v
FROM kpi, LATERAL (VALUES ('IMM-ZD-OPEN', 0, 0, CAST(zd AS DOUBLE)), ('IMM-UI-OPEN', 0, 0, CAST(ui AS DOUBLE)),
                          ('IMM-RECOVERED', 0, 0, CAST(rec AS DOUBLE)),
                          ('IMM-FIC-COV', fic_due, fic, round(100.0 * fic / nullif(fic_due, 0), 1))) AS x(code, d, r, v)
"""


# The monthly aggregate of December 2025, computed independently in DuckDB.
IMMUNIZATION_MONTHLY_AGGREGATE_SQL = _aggregate_sql([REPORT_MONTH])


def _backfill_sql() -> str:
    from healthloom.operators.immunization import month_periods

    return _aggregate_sql(month_periods(BACKFILL_FIRST, BACKFILL_LAST))


# Every month of the programme, computed independently in DuckDB.
IMMUNIZATION_AGGREGATE_BACKFILL_SQL = _backfill_sql()


def _stored_months(spark: SparkSession, data_dir: str, periods, table_dir: str | None) -> DataFrame:
    """Compute the monthly aggregate of some months, put them in place of the stored ones, and return them."""
    from healthloom.operators.immunization import AGGREGATE_COLUMNS

    w = _w(spark, data_dir)
    root = table_dir or kept_dir(spark, "immunization_aggregate", data_dir)
    table = storage.PartedTable(spark, f"{root}/agg_immunization_monthly", F.col("period_month"))
    months = [str(start) for start, _ in periods]
    whole = table.replace(w.immunization_aggregate(periods).select(*AGGREGATE_COLUMNS), months)
    storage.VersionedTable(spark, f"{root}/mv_immunization_monthly_report").commit(whole)
    return table.read(months)


def immunization_monthly_aggregate(spark: SparkSession, data_dir: str, month=REPORT_MONTH,
                                   table_dir: str | None = None) -> DataFrame:
    """Coverage per dose and four KPIs at six levels for one month, which alone changes in the stored aggregate."""
    return _stored_months(spark, data_dir, [month], table_dir)


def immunization_aggregate_backfill(spark: SparkSession, data_dir: str, first_month: dt.date = BACKFILL_FIRST,
                                    last_month: dt.date = BACKFILL_LAST, table_dir: str | None = None) -> DataFrame:
    """The monthly aggregate for every month of the programme, as one plan; exactly these months are overwritten."""
    from healthloom.operators.immunization import month_periods

    return _stored_months(spark, data_dir, month_periods(first_month, last_month), table_dir)
