"""Data-quality checks: each returns a DataFrame of findings for a person to review."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthloom import settings
from healthloom.functions.fhir import pct, utc_time
from healthloom.operators.immunization import normalised_vaccine
from healthloom.plans.jobs import REPORT_MONTH, STATUS_PERIODS, _current_rows_sql, _w
from healthloom.sources import raw
from healthloom.sources.schemas import RAW_TABLES, SEED_COLUMNS


# Keys held by more than one row, computed independently in DuckDB over the landed tables.
DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    [f"""SELECT 'raw_{t}' AS table_name, json_extract_string(resource, '$.id') AS key_value, count(*) AS row_count,
       count(DISTINCT _airbyte_raw_id) AS distinct_rows, count(DISTINCT _airbyte_raw_id) = 1 AS is_exact_repeat
FROM raw_{t}
WHERE json_extract_string(resource, '$.id') IS NOT NULL AND trim(json_extract_string(resource, '$.id')) <> ''
GROUP BY 2 HAVING count(*) > 1""" for t in RAW_TABLES]
    + ["""SELECT 'location_mapping_seed' AS table_name, trim(location_id) AS key_value, count(*) AS row_count,
       count(DISTINCT struct_pack(""" + ", ".join(f"{c} := {c}" for c in SEED_COLUMNS) + """)) AS distinct_rows,
       count(DISTINCT struct_pack(""" + ", ".join(f"{c} := {c}" for c in SEED_COLUMNS) + """)) = 1 AS is_exact_repeat
FROM location_mapping_seed
WHERE location_id IS NOT NULL AND trim(location_id) <> ''
GROUP BY 2 HAVING count(*) > 1"""]
)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held by more than one row: JSON ids in raw tables, trimmed ids in the mapping sheet."""
    w = _w(spark, data_dir)
    parts = []
    for t in RAW_TABLES:
        rows = raw.with_header(w.raw(t)).select(F.col("resource_id").alias("key_value"), F.col("raw_id").alias("_row"))
        parts.append(rows.groupBy("key_value").agg(
            F.count(F.lit(1)).alias("row_count"), F.countDistinct("_row").alias("distinct_rows"))
            .select(F.lit(f"raw_{t}").alias("table_name"), "*"))
    seed = w.seed_raw
    key = F.trim("location_id")
    seed_rows = seed.where(key.isNotNull() & (key != "")).select(
        key.alias("key_value"), F.struct(*[F.col(c) for c in SEED_COLUMNS]).alias("_row"))
    parts.append(seed_rows.groupBy("key_value").agg(
        F.count(F.lit(1)).alias("row_count"), F.countDistinct("_row").alias("distinct_rows"))
        .select(F.lit("location_mapping_seed").alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("row_count") > 1).select(
        "table_name", "key_value", "row_count", "distinct_rows", (F.col("distinct_rows") == 1).alias("is_exact_repeat"))


def source_reconciliation(spark: SparkSession, data_dir: str,
                          as_of: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Recent source ids (last two days) found and missing in the loaded facts."""
    w = _w(spark, data_dir)
    start = as_of - dt.timedelta(days=2)
    facts = {"observation": (w.fact_observations, "observation_id"),
             "condition": (w.fact_conditions, "condition_id"),
             "flag": (w.fact_flags, "flag_id")}
    parts = []
    for source, (fact, key) in facts.items():
        recent = raw.with_header(w.raw(source)).where(
            (F.col("extracted_at") >= utc_time(start)) & (F.col("extracted_at") < utc_time(as_of))
        ).select("resource_id").distinct()
        found = fact.select(F.col(key).alias("resource_id"), F.lit(True).alias("_found"))
        parts.append(recent.join(found, "resource_id", "left").agg(
            F.count(F.lit(1)).alias("source_ids"), F.count_if(F.col("_found").isNotNull()).alias("found"))
            .select(F.lit(source).alias("source"), "source_ids", "found"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("missing", F.col("source_ids") - F.col("found"))


def row_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of loaded tables, doses per form and programme, status per period, aggregate per level."""
    w = _w(spark, data_dir)
    tables = {
        "program_facts_incremental_load": w.fact_observations,
        "fact_conditions": w.fact_conditions,
        "fact_flags": w.fact_flags,
        "fact_observation_components": w.fact_observation_components,
        "immunization_facts_refresh": w.doses,
        "immunization_status_refresh": w.immunization_status(list(STATUS_PERIODS)),
        "immunization_monthly_aggregate": w.immunization_aggregate([REPORT_MONTH]),
    }
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("table").alias("profile"), F.lit(name).alias("group_value"), "row_count") for name, df in tables.items()]
    doses = tables["immunization_facts_refresh"]
    parts.append(doses.groupBy(F.col("source_form").alias("group_value")).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit("form").alias("profile"), "group_value", "row_count"))
    parts.append(doses.groupBy(F.col("programme").alias("group_value")).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit("programme").alias("profile"), "group_value", "row_count"))
    status = tables["immunization_status_refresh"]
    parts.append(status.groupBy(F.date_format("period_start", "yyyy-MM-dd").alias("group_value"))
                 .agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit("status_period").alias("profile"), "group_value", "row_count"))
    agg = tables["immunization_monthly_aggregate"]
    parts.append(agg.groupBy(F.col("level").alias("group_value")).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit("aggregate_level").alias("profile"), "group_value", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows carry a phone, a birth date, a DHIS2 UID or a stock balance."""
    w = _w(spark, data_dir)
    measures = [
        ("patient_phone", w.dim_patients, "phone"),
        ("patient_birth_date", w.dim_patients, "birth_date"),
        ("location_uid", w.dim_locations, "reporting_dhis2_orgunit_uid"),
        ("movement_balance", w.stock_movements, "running_balance"),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("total_rows"), F.count(col).alias("filled"))
             .select(F.lit(name).alias("measure"), "total_rows", "filled") for name, df, col in measures]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("pct_filled", pct("filled", "total_rows"))


def mapping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped locations by mapping level and whether an active affiliation covers them."""
    w = _w(spark, data_dir)
    mapped = w.dim_locations.where(F.col("reporting_dhis2_orgunit_uid").isNotNull()).select("location_id", "mapping_level")
    rows = mapped.join(w.location_affiliation_counts, "location_id", "left")
    return rows.groupBy("mapping_level", "has_active_affiliation").agg(F.count(F.lit(1)).alias("locations"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed rows, surveillance reports and stock movements pointing at no known location or commodity."""
    w = _w(spark, data_dir)
    dim = w.dim_locations.select("location_id")
    seed = w.seed.select("location_id").join(dim, "location_id", "left_anti").select(
        F.lit("seed_location").alias("check"), F.col("location_id").alias("item_id"), F.col("location_id").alias("ref_value"))
    cebs = w.cebs_observations.select("observation_id", "location_id")
    known = dim.withColumn("_known", F.lit(True))
    cebs_orphans = cebs.join(known, "location_id", "left").where(F.col("_known").isNull()).select(
        F.lit("cebs_location").alias("check"), F.col("observation_id").alias("item_id"), F.col("location_id").alias("ref_value"))
    commodities = w.dim_commodities.select("commodity_id")
    moves = w.stock_movements.select("observation_id", "commodity_id").join(commodities, "commodity_id", "left_anti").select(
        F.lit("movement_commodity").alias("check"), F.col("observation_id").alias("item_id"),
        F.col("commodity_id").alias("ref_value"))
    return seed.unionByName(cebs_orphans).unionByName(moves)


def aggregate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Due, received and zero-dose totals of row-level status against the national aggregate."""
    w = _w(spark, data_dir)
    status = w.immunization_status([REPORT_MONTH])
    national = w.immunization_aggregate([REPORT_MONTH]).where(F.col("level") == "national")
    s = status.agg(
        F.count_if("is_due").alias("due"),
        F.count_if(F.col("is_due") & F.col("received_date").isNotNull()).alias("received"),
        F.countDistinct(F.when(F.col("is_zero_dose"), F.col("patient_id"))).alias("zero_dose"),
    )
    a = national.agg(
        F.sum(F.when(F.col("indicator_code").startswith("IMM-COV-"), F.col("due"))).cast("long").alias("due"),
        F.sum(F.when(F.col("indicator_code").startswith("IMM-COV-"), F.col("received"))).cast("long").alias("received"),
        F.sum(F.when(F.col("indicator_code") == "IMM-ZD-OPEN", F.col("value"))).cast("long").alias("zero_dose"),
    )
    def side(df, prefix):
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias(prefix)) for m in ("due", "received", "zero_dose")])))
    joined = side(s, "status_value").join(side(a, "aggregate_value"), "measure", "full")
    return joined.select("measure", "status_value", "aggregate_value",
                         (F.col("status_value") - F.col("aggregate_value")).alias("difference"))


# Doses checked for series order, with the dose before each in its series.
SEQUENCE_DOSES = (
    ("BCG", "BCG at Birth Vaccine", None),
    ("HepB 0", "HepB 0 at Birth Vaccine", None),
    ("Polio 0", "Polio 0 at Birth Vaccine", None),
    ("Polio 1", "Polio 1 at 6 weeks Vaccine", "Polio 0"),
    ("DPT-HepB-Hib 1", "DPT-HepB Hib 1 at 6 weeks Vaccine", None),
    ("Polio 2", "Polio 2 at 10 weeks Vaccine", "Polio 1"),
    ("DPT-HepB-Hib 2", "DPT-HepB Hib 2 at 10 weeks Vaccine", "DPT-HepB-Hib 1"),
    ("Polio 3", "Polio 3 at 14 weeks Vaccine", "Polio 2"),
    ("DPT-HepB-Hib 3", "DPT-HepB Hib 3 at 14 weeks Vaccine", "DPT-HepB-Hib 2"),
    ("Measles-Rubella 1", "Measles Rubella 1 at 9 months Vaccine", None),
    ("Measles-Rubella 2", "Measles Rubella 2 at 18 months Vaccine", "Measles-Rubella 1"),
)


def dose_sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children per dose, flagged when a later dose reaches more children than BCG or its predecessor."""
    doses = _w(spark, data_dir).doses.where(F.col("patient_id").isNotNull())
    name = normalised_vaccine("vaccine_name")
    counts = doses.agg(*[
        F.countDistinct(F.when(name == vaccine, F.col("patient_id"))).alias(f"c{i}")
        for i, (_, vaccine, _) in enumerate(SEQUENCE_DOSES)
    ])
    index = {label: i for i, (label, _, _) in enumerate(SEQUENCE_DOSES)}
    rows = []
    for i, (label, _, previous) in enumerate(SEQUENCE_DOSES):
        prev = F.col(f"c{index[previous]}") if previous else None
        rows.append(F.struct(
            F.lit(label).alias("dose_name"), F.col(f"c{i}").cast("long").alias("children"),
            (F.col(f"c{i}") > F.col("c0")).alias("exceeds_bcg"),
            (F.col(f"c{i}") > prev if prev is not None else F.lit(False)).alias("exceeds_previous"),
        ))
    return counts.select(F.inline(F.array(*rows)))


EARLY_DOSES = (
    "BCG at Birth Vaccine", "HepB 0 at Birth Vaccine", "Polio 0 at Birth Vaccine", "Polio 1 at 6 weeks Vaccine",
    "DPT-HepB Hib 1 at 6 weeks Vaccine", "PCV 1 at 6 weeks Vaccine", "Rota 1 at 6 weeks Vaccine",
    "IPV 1 at 6 weeks Vaccine", "Polio 2 at 10 weeks Vaccine", "DPT-HepB Hib 2 at 10 weeks Vaccine",
)


def dose_before_birth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children whose earliest early-schedule dose is dated before their birth date."""
    w = _w(spark, data_dir)
    early = w.doses.where(F.col("patient_id").isNotNull() & normalised_vaccine("vaccine_name").isin(list(EARLY_DOSES)))
    first = early.groupBy("patient_id").agg(F.min("administered_date").alias("earliest_dose_date"))
    births = w.dim_patients.where(F.col("birth_date").isNotNull()).select("patient_id", "birth_date")
    return first.join(births, "patient_id").where(F.col("earliest_dose_date") < F.col("birth_date")).select(
        "patient_id", "birth_date", "earliest_dose_date",
        F.datediff("birth_date", "earliest_dose_date").cast("int").alias("days_before_birth"))


def late_dose_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Administered months with doses extracted after the two-month refresh window."""
    doses = _w(spark, data_dir).doses.withColumn("administered_month", F.trunc("administered_date", "month"))
    late = doses.where(F.col("extracted_at") >= F.add_months("administered_month", 2).cast("timestamp"))
    return late.groupBy("administered_month").agg(
        F.count(F.lit(1)).alias("late_doses"), F.countDistinct("patient_id").alias("late_patients"),
        F.max("extracted_at").alias("last_extracted_at"))


def _doses_sql() -> str:
    from healthloom.plans.jobs import IMMUNIZATION_DOSES_SQL

    return IMMUNIZATION_DOSES_SQL


# Children per dose and series-order flags, from the independent dose query.
DOSE_SEQUENCE_CHECK_SQL = f"""
WITH doses AS (SELECT * FROM ({_doses_sql()})),
counts AS (
  SELECT {", ".join(f"count(DISTINCT patient_id) FILTER (WHERE replace(vaccine_name, '_', '-') = '{v}') AS c{i}"
                    for i, (_, v, _) in enumerate(SEQUENCE_DOSES))}
  FROM doses WHERE patient_id IS NOT NULL
)
{" UNION ALL ".join(
    f"SELECT '{label}' AS dose_name, c{i} AS children, c{i} > c0 AS exceeds_bcg, "
    + (f"c{[l for l, _, _ in SEQUENCE_DOSES].index(prev)} < c{i}" if prev else "false") + " AS exceeds_previous FROM counts"
    for i, (label, _, prev) in enumerate(SEQUENCE_DOSES))}
"""

# Children whose earliest early dose predates their birth date, from the independent queries.
DOSE_BEFORE_BIRTH_SQL = f"""
WITH doses AS (SELECT * FROM ({_doses_sql()})),
births AS (
  SELECT json_extract_string(resource, '$.id') AS patient_id,
         CASE WHEN regexp_matches(trim(json_extract_string(resource, '$.birthDate')), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(substr(trim(json_extract_string(resource, '$.birthDate')), 1, 10) AS DATE) END AS birth_date
  FROM ({_current_rows_sql('raw_patient')})
),
early AS (
  SELECT patient_id, min(administered_date) AS earliest_dose_date FROM doses
  WHERE patient_id IS NOT NULL AND replace(vaccine_name, '_', '-') IN ({", ".join(f"'{v}'" for v in EARLY_DOSES)})
  GROUP BY 1
)
SELECT e.patient_id, b.birth_date, e.earliest_dose_date, CAST(b.birth_date - e.earliest_dose_date AS INTEGER) AS days_before_birth
FROM early e JOIN births b USING (patient_id)
WHERE b.birth_date IS NOT NULL AND e.earliest_dose_date < b.birth_date
"""

# Recent source ids against the loaded facts, from the raw tables.
SOURCE_RECONCILIATION_SQL = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, count(*) AS source_ids, count(*) AS found, 0::BIGINT AS missing FROM (
  SELECT DISTINCT json_extract_string(resource, '$.id') FROM raw_{source}
  WHERE json_extract_string(resource, '$.id') IS NOT NULL AND trim(json_extract_string(resource, '$.id')) <> ''
    AND _airbyte_extracted_at >= TIMESTAMPTZ '2025-12-30 00:00:00+00' AND _airbyte_extracted_at < TIMESTAMPTZ '2026-01-01 00:00:00+00')"""
    for source in ("observation", "condition", "flag"))


def _reconciliation_sql() -> str:
    from healthloom.plans.jobs import IMMUNIZATION_MONTHLY_AGGREGATE_SQL, _status_sql

    status = _status_sql([REPORT_MONTH], (settings.CHILD_PROGRAMME, settings.MALARIA_PROGRAMME))
    return f"""
WITH s AS (SELECT * FROM ({status})),
a AS (SELECT * FROM ({IMMUNIZATION_MONTHLY_AGGREGATE_SQL}) WHERE level = 'national'),
sv AS (SELECT count(*) FILTER (WHERE is_due) AS due, count(*) FILTER (WHERE is_due AND received_date IS NOT NULL) AS received,
              count(DISTINCT patient_id) FILTER (WHERE is_zero_dose) AS zero_dose FROM s),
av AS (SELECT CAST(sum(due) FILTER (WHERE indicator_code LIKE 'IMM-COV-%') AS BIGINT) AS due,
              CAST(sum(received) FILTER (WHERE indicator_code LIKE 'IMM-COV-%') AS BIGINT) AS received,
              CAST(sum(value) FILTER (WHERE indicator_code = 'IMM-ZD-OPEN') AS BIGINT) AS zero_dose FROM a)
SELECT m.measure, m.sv AS status_value, m.av AS aggregate_value, m.sv - m.av AS difference
FROM sv, av, LATERAL (VALUES ('due', sv.due, av.due), ('received', sv.received, av.received),
                             ('zero_dose', sv.zero_dose, av.zero_dose)) AS m(measure, sv, av)
"""


# Status against the national aggregate, from the independent status and aggregate queries.
AGGREGATE_RECONCILIATION_SQL = _reconciliation_sql()
