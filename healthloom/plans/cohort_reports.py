"""The wide child-cohort mart and its reports.

The snapshot is the current row per living child under five; the monthly
mart is the same row as of every month's last day since the programme
started.  Reports read the monthly mart for every month at once (filter the
``reporting_month`` column for one month).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthloom import settings
from healthloom.functions.fhir import pct
from healthloom.operators import cohort, storage
from healthloom.operators.ranking import ranked
from healthloom.plans.jobs import BACKFILL_FIRST, BACKFILL_LAST, _w
from healthloom.plans.warehouse import DEFAULT_AS_OF, Warehouse
from healthloom.runtime import kept_dir


def _matrix(w: Warehouse) -> DataFrame:
    return w._keep("dose_matrix", lambda: cohort.dose_matrix(w.doses))


def _monthly(w: Warehouse) -> DataFrame:
    """Every month of the programme; only the row per child behind it is stored, not the row per child and month."""
    return cohort.month_ends(_children(w, BACKFILL_FIRST, BACKFILL_LAST), BACKFILL_FIRST, BACKFILL_LAST)


def _children(w: Warehouse, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """The stored row per child behind the months of a range."""
    return w._keep(("monthly_children", first_month, last_month), lambda: cohort.monthly_children(
        w.dim_patients, w.stg_practitioners, _matrix(w), cohort.monthly_dose_counts(w.doses, first_month), first_month, last_month))


def _snapshot(w: Warehouse, as_of: dt.date) -> DataFrame:
    return w._keep(("wide_snapshot", as_of), lambda: cohort.patient_snapshot(
        w.dim_patients, w.stg_practitioners, _matrix(w), as_of))


def imm_patient_status_snapshot(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Current wide row per living child under five: ages, dose dates, record counts and flags."""
    return _snapshot(_w(spark, data_dir), as_of)


def imm_patient_monthly_rebuild(spark: SparkSession, data_dir: str, first_month: dt.date = BACKFILL_FIRST,
                                last_month: dt.date = BACKFILL_LAST, force: bool = False,
                                table_dir: str | None = None) -> DataFrame:
    """Store the wide monthly mart: the last month anew, the others only if not yet stored or with ``force``."""
    w = _w(spark, data_dir)
    table = storage.VersionedTable(spark, f"{table_dir or kept_dir(spark, 'imm_patient_monthly', data_dir)}/fact_imm_patient_monthly",
                                   partition_by=("reporting_month",))
    stored = table.read()
    wanted = cohort.month_ends(_children(w, first_month, last_month), first_month, last_month, apart=True)
    months = [p[0] for p in _months(first_month, last_month)]
    if stored is not None and not force:
        stored = stored.where(F.col("reporting_month") != F.lit(last_month))
        done = stored.select("reporting_month").distinct()
        wanted = wanted.join(done, "reporting_month", "left_anti")
        return table.commit(stored.unionByName(wanted))
    return table.commit(storage.overwrite_periods(stored, wanted, "reporting_month", months))


def _months(first: dt.date, last: dt.date):
    from healthloom.operators.immunization import month_periods

    return month_periods(first, last)


def imm_location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: cohort sizes, flag counts and percentages, malaria and HPV counts (snapshot)."""
    snap = _snapshot(_w(spark, data_dir), DEFAULT_AS_OF)
    return cohort.location_summary(snap, "snapshot_date", "age_days")


def imm_location_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-location summary for every reporting month."""
    return cohort.location_summary(_monthly(_w(spark, data_dir)), "reporting_month", "age_days_at_period")


def cohort_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline cohort counts and percentages per month; FIC over children aged 540 days or more."""
    m = _monthly(_w(spark, data_dir))
    age = F.col("age_days_at_period")
    out = m.groupBy("reporting_month").agg(
        F.count(F.lit(1)).alias("registered_children"),
        F.count_if(age.between(0, 730)).alias("eligible_0_24m"),
        F.count_if(age.between(0, 1825)).alias("eligible_under5"),
        F.count_if("is_zero_dose").alias("zero_dose_count"),
        F.count_if("is_under_immunised").alias("under_immunised_count"),
        F.count_if("is_fic").alias("fic_count"),
        F.count_if(age >= 540).alias("fic_eligible"),
    )
    return out.select("reporting_month", "registered_children", "eligible_0_24m", "eligible_under5", "zero_dose_count",
                      pct("zero_dose_count", "eligible_0_24m").alias("zero_dose_pct"), "under_immunised_count",
                      "fic_count", pct("fic_count", "fic_eligible").alias("fic_coverage_pct"))


def cohort_antigen_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nineteen dose-coverage rows per month from one aggregate of the monthly mart."""
    return cohort.antigen_coverage(_monthly(_w(spark, data_dir)))


def cohort_line_list(spark: SparkSession, data_dir: str, kind: str = "zero_dose",
                     month: dt.date = BACKFILL_LAST) -> DataFrame:
    """Line list for a month: zero-dose children with household, FIC children with completion date, or all."""
    m = _monthly(_w(spark, data_dir)).where(F.col("reporting_month") == F.lit(month))
    base = ["reporting_month", "patient_id", "full_name", "gender", "birth_date", "age_days_at_period",
            "household_id", "phone", "vht_name", "village_name", "health_facility_name", "district_name"]
    if kind == "zero_dose":
        return m.where("is_zero_dose").select(*base).orderBy("district_name", "village_name", "patient_id")
    if kind == "fic":
        return m.where("is_fic").select(*base, F.col("mr2_date").alias("completion_date")).orderBy("patient_id")
    return m.orderBy("patient_id")


# Dose rules of the outstanding-dose list: label, minimum age in days, dose column.
MISSING_DOSE_RULES = tuple((name, age, col) for _, name, _, age, col in cohort.COVERAGE_ROWS)


# The snapshot list's rules: label, dose column, minimum age in completed months (0: always due).
SNAPSHOT_MISSING_RULES = (
    ("BCG", "bcg_date", 0), ("HepB Birth", "hepb0_date", 0), ("OPV0", "opv0_date", 0), ("DPT1", "dpt1_date", 0),
    ("DPT2", "dpt2_date", 0), ("DPT3", "dpt3_date", 0), ("PCV1", "pcv1_date", 0), ("PCV2", "pcv2_date", 0),
    ("PCV3", "pcv3_date", 0), ("Rota1", "rota1_date", 0), ("Rota2", "rota2_date", 0), ("IPV", "ipv1_date", 0),
    ("MR1", "mr1_date", 9), ("YF", "yf_date", 9), ("MR2", "mr2_date", 15),
)


def snapshot_missing_doses(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Under-immunised children of the snapshot with missing doses by its 15 rules (three by age in months)."""
    snap = _snapshot(_w(spark, data_dir), as_of).where("is_under_immunised")
    months = F.col("age_months")
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull() & (months >= m), F.lit(label))
                                  for label, c, m in SNAPSHOT_MISSING_RULES])
    return snap.select("patient_id", "full_name", "gender", "age_months", "phone", "vht_name", "village_name",
                       missing.alias("missing_doses")).orderBy(F.col("age_months").desc(), "patient_id")


def cohort_missing_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Under-immunised children per month with the doses they are old enough for but lack (19 rules by age in days).

    A child that lacks none by these rules has an empty list.
    """
    m = _monthly(_w(spark, data_dir)).where("is_under_immunised")
    age = F.col("age_days_at_period")
    missing = F.concat_ws(", ", *[F.when((age >= a) & F.col(c).isNull(), F.lit(name)) for name, a, c in MISSING_DOSE_RULES])
    return m.select("reporting_month", "patient_id", "full_name", "age_days_at_period", "vht_name", "village_name",
                    missing.alias("outstanding_doses"))


def vht_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort and flag counts per month, VHT name and village."""
    m = _monthly(_w(spark, data_dir))
    return m.groupBy("reporting_month", "vht_name", "village_name").agg(
        F.count(F.lit(1)).alias("children"), F.count_if("is_zero_dose").alias("zero_dose"),
        F.count_if("is_under_immunised").alias("under_immunised"), F.count_if("is_fic").alias("fic"))


def cohort_location_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Villages, subcounties and districts ranked by zero-dose children, per month."""
    names, counts = ("district_name", "subcounty_name", "village_name"), ("children", "zero_dose", "under_immunised")
    villages = _monthly(_w(spark, data_dir)).groupBy("reporting_month", *names).agg(
        F.count(F.lit(1)).alias("children"), F.count_if("is_zero_dose").alias("zero_dose"),
        F.count_if("is_under_immunised").alias("under_immunised"))
    levels = F.array(*[
        F.struct(F.lit(level).alias("level"), *[(F.col(c) if i < depth else F.lit(None).cast("string")).alias(c) for i, c in enumerate(names)])
        for depth, level in enumerate(("district", "subcounty", "village"), start=1)])
    out = villages.select("reporting_month", *counts, F.inline(levels)).groupBy("reporting_month", "level", *names).agg(
        *[F.sum(c).alias(c) for c in counts])
    order = [F.desc("zero_dose"), *[F.asc_nulls_last(c) for c in ("district_name", "subcounty_name", "village_name")]]
    return ranked(out, order, within=("reporting_month", "level")).withColumn("rank", F.col("rank").cast("int"))


def cohort_district_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-dose and FIC counts per district and month."""
    m = _monthly(_w(spark, data_dir))
    return m.groupBy("reporting_month", "district_name").agg(
        F.count(F.lit(1)).alias("children"), F.count_if("is_zero_dose").alias("zero_dose"),
        F.count_if("is_fic").alias("fic"))


def zero_dose_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct households with a zero-dose child, per subcounty and month."""
    m = _monthly(_w(spark, data_dir)).where(F.col("is_zero_dose") & F.col("household_id").isNotNull())
    return m.groupBy("reporting_month", "district_name", "subcounty_name").agg(
        F.countDistinct("household_id").alias("households"), F.count(F.lit(1)).alias("zero_dose_children"))


def malaria_hpv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and final malaria doses and both HPV doses per month and location."""
    summary = imm_location_monthly(spark, data_dir)
    return summary.groupBy("reporting_month", "district_name", "subcounty_name", "health_facility_name").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("malaria_dose1_count", "malaria_complete_count",
                                                   "hpv_dose1_count", "hpv_dose2_count")])


def vht_activity(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                 doses_from: dt.date = dt.date(2018, 1, 1)) -> DataFrame:
    """Every active VHT, even without data: patients, households and doses for all time, this year and three months.

    ``as_of`` is the day after the last one reported on, and "this year" is the
    year of that last day.  "All time" patients are those of the latest month's
    cohort; the other windows count living under-fives by the last update of
    their record.  Doses count from ``doses_from``, for the VHT of the patient.
    """
    w = _w(spark, data_dir)
    places = ("district_name", "subcounty_name", "parish_name", "health_facility_name", "village_name")
    end = F.lit(as_of).cast("date")
    windows = {"this_year": F.trunc(F.date_sub(end, 1), "year"), "last_3_months": F.add_months(end, -3)}
    homes = w.dim_locations.select("location_id", *places)
    roster = (w.practitioner_assignments.where(F.col("is_vht") & F.col("role_active") & F.col("practitioner_id").isNotNull())
              .join(homes, "location_id", "left").groupBy("practitioner_id")
              .agg(F.max("practitioner_name").alias("vht_name"),
                   F.min_by(F.struct(*places), F.struct(F.col("village_name").isNull(), "village_name", "location_id")).alias("home"))
              .select("practitioner_id", "vht_name", "home.*"))
    latest = _monthly(w).where(F.col("reporting_month") == F.lit(BACKFILL_LAST)).groupBy(F.col("vht_id").alias("practitioner_id")).agg(
        F.count(F.lit(1)).alias("patients_all_time"), F.countDistinct("household_id").alias("households_all_time"))

    children = (w.dim_patients.join(w.stg_patients.select("patient_id", F.to_date("last_updated").alias("updated")), "patient_id")
                .where((F.col("birth_date") >= F.add_months(end, -60)) & ~F.coalesce("is_deceased", F.lit(False)))
                .select(F.col("practitioner_tag_id").alias("practitioner_id"), "household_id", "updated"))
    # A household is in a window exactly if its latest update is, so one row per household serves all windows.
    homes_seen = children.groupBy("practitioner_id", "household_id").agg(
        F.max("updated").alias("latest"), *[F.count_if(F.col("updated") >= start).alias(name) for name, start in windows.items()])
    seen = homes_seen.groupBy("practitioner_id").agg(
        *[F.sum(name).alias(f"patients_{name}") for name in windows],
        *[F.count_if(F.col("household_id").isNotNull() & (F.col("latest") >= start)).alias(f"households_{name}") for name, start in windows.items()])

    date = F.col("administered_date")
    given = (w.doses.where((date >= F.lit(doses_from)) & (date < end)).select("patient_id", "administered_date")
             .join(w.dim_patients.select("patient_id", F.col("practitioner_tag_id").alias("practitioner_id")), "patient_id"))
    doses = given.groupBy("practitioner_id").agg(
        F.count(F.lit(1)).alias("doses_all_time"), *[F.count_if(date >= start).alias(f"doses_{name}") for name, start in windows.items()],
        F.max(date).alias("last_dose_date"))

    counts = [f"{what}_{when}" for what in ("patients", "households", "doses") for when in ("all_time", *windows)]
    joined = roster
    for part in (latest, seen, doses):
        joined = joined.join(part, "practitioner_id", "left")
    counted = joined.select("practitioner_id", "vht_name", *places,
                            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], "last_dose_date")
    return counted.select("*", F.datediff(end, "last_dose_date").alias("days_since_last_dose"),
                          (F.col("doses_all_time") == 0).alias("never_reported"),
                          *[(F.col(f"doses_{name}") == 0).alias(f"not_reporting_{name}") for name in windows])


def cohort_reconciliation(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The snapshot against its inputs: freshness, cohort size, any-dose count, earliest dates."""
    w = _w(spark, data_dir)
    snap = _snapshot(w, as_of)
    as_of_col = F.lit(as_of).cast("date")
    living = w.dim_patients.where(F.col("birth_date").between(F.add_months(as_of_col, -60), as_of_col)
                                  & ~F.coalesce("is_deceased", F.lit(False)))
    s = snap.agg(
        F.max("snapshot_date").cast("string").alias("snapshot_date"),
        F.count(F.lit(1)).alias("cohort"),
        F.count_if(F.col("child_doses_received") + F.col("malaria_doses_received") + F.col("hpv_doses_received") > 0).alias("any_dose"),
        F.min("bcg_date").cast("string").alias("earliest_bcg"),
    )
    cohort_ids = living.select("patient_id")
    dosed = w.doses.join(cohort_ids, "patient_id", "left_semi")
    i = living.agg(F.count(F.lit(1)).alias("cohort")).crossJoin(
        dosed.agg(F.countDistinct("patient_id").alias("any_dose"),
                  F.min(F.when(F.upper(F.col("vaccine_name")).startswith("BCG"), F.col("administered_date"))).cast("string").alias("earliest_bcg")))
    checks = [("snapshot_date", s["snapshot_date"], F.lit(as_of.isoformat())),
              ("cohort", s["cohort"].cast("string"), i["cohort"].cast("string")),
              ("any_dose", s["any_dose"].cast("string"), i["any_dose"].cast("string")),
              ("earliest_bcg", s["earliest_bcg"], i["earliest_bcg"])]
    joined = s.crossJoin(i)
    return joined.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), a.alias("snapshot_value"), b.alias("input_value"),
                 F.coalesce(a == b, a.isNull() & b.isNull()).alias("matches"))
        for name, a, b in checks])))
