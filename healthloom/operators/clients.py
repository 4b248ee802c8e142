"""Clients: staged patients, households, household membership and the patient dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthloom import settings
from healthloom.functions import ages
from healthloom.functions.fhir import (
    best_phone,
    first_coding,
    first_of,
    human_name,
    identifier_by_use,
    ref_id,
    ref_type,
    strict_date,
    strict_timestamp,
    tag_code,
    tolerant_bool,
)


def typed_patient_values(patients: DataFrame) -> DataFrame:
    """Cleaned typed leaves of each patient: birth date, death time, active, deceased flag."""
    r = F.col("r")
    return patients.select(
        F.col("resource_id").alias("patient_id"),
        strict_date(r["birthDate"]).alias("birth_date"),
        strict_timestamp(r["deceasedDateTime"]).alias("deceased_at"),
        tolerant_bool(r["active"], True).alias("is_active"),
        tolerant_bool(r["deceasedBoolean"], None).alias("deceased_flag"),
    )


def provenance_tags(tags) -> list:
    """The five provenance tag columns of a meta.tag array."""
    return [
        tag_code(tags, settings.TAG_PRACTITIONER).alias("practitioner_tag_id"),
        tag_code(tags, settings.TAG_CARE_TEAM).alias("care_team_tag_id"),
        tag_code(tags, settings.TAG_ORGANISATION).alias("organization_tag_id"),
        tag_code(tags, settings.TAG_LOCATION).alias("location_tag_id"),
        tag_code(tags, settings.TAG_APP_VERSION).alias("app_version"),
    ]


def stg_patients(patients: DataFrame) -> DataFrame:
    """Demographics, death fields, best phone, identifiers and provenance tags per patient."""
    r = F.col("r")
    deceased_flag = tolerant_bool(r["deceasedBoolean"], None)
    deceased_at = strict_timestamp(r["deceasedDateTime"])
    return patients.select(
        F.col("resource_id").alias("patient_id"),
        human_name(r["name"]).alias("full_name"),
        r["gender"].alias("gender"),
        strict_date(r["birthDate"]).alias("birth_date"),
        tolerant_bool(r["active"], True).alias("is_active"),
        deceased_flag.alias("deceased_flag"),
        deceased_at.alias("deceased_at"),
        F.coalesce(deceased_flag, deceased_at.isNotNull()).alias("is_deceased"),
        best_phone(r["telecom"]).alias("phone"),
        identifier_by_use(r["identifier"], "official").alias("official_identifier"),
        identifier_by_use(r["identifier"], "secondary").alias("secondary_identifier"),
        *provenance_tags(r["meta"]["tag"]),
        "version_id",
        "last_updated",
        "extracted_at",
    )


def patient_history(versions: DataFrame) -> DataFrame:
    """Every recorded version of each patient, numbered, with the time span in which it held.

    ``versions`` are parsed rows of all deliveries; a version delivered twice counts once.
    """
    r = F.col("r")
    typed = versions.select(
        F.col("resource_id").alias("patient_id"), "raw_id", "last_updated", F.col("extracted_at").alias("valid_from"),
        human_name(r["name"]).alias("full_name"), r["gender"].alias("gender"), strict_date(r["birthDate"]).alias("birth_date"),
        tolerant_bool(r["active"], True).alias("is_active"),
        F.coalesce(tolerant_bool(r["deceasedBoolean"], None), strict_timestamp(r["deceasedDateTime"]).isNotNull()).alias("is_deceased"),
        tag_code(r["meta"]["tag"], settings.TAG_PRACTITIONER).alias("practitioner_tag_id"),
        tag_code(r["meta"]["tag"], settings.TAG_LOCATION).alias("location_tag_id"),
    ).dropDuplicates(["patient_id", "raw_id"])
    order = Window.partitionBy("patient_id").orderBy("valid_from", F.col("last_updated").asc_nulls_first(), "raw_id")
    return typed.select(
        "patient_id", F.row_number().over(order).alias("version_number"), "full_name", "gender", "birth_date", "is_active",
        "is_deceased", "practitioner_tag_id", "location_tag_id", "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
        F.lead("raw_id").over(order).isNull().alias("is_current"))


def household_groups(groups: DataFrame) -> DataFrame:
    """Current Groups coded as households."""
    return groups.where(first_coding(F.col("r")["code"])["code"] == settings.HOUSEHOLD_GROUP_CODE)


def stg_households(groups: DataFrame) -> DataFrame:
    """Households: name, active (default true), managing location, identifier, tags."""
    r = F.col("r")
    return household_groups(groups).select(
        F.col("resource_id").alias("household_id"),
        r["name"].alias("household_name"),
        tolerant_bool(r["active"], True).alias("is_active"),
        ref_id(r["managingEntity"]["reference"]).alias("location_id"),
        first_of(r["identifier"])["value"].alias("household_identifier"),
        first_coding(r["code"])["code"].alias("group_code"),
        r["type"].alias("group_type"),
        *provenance_tags(r["meta"]["tag"]),
        "last_updated",
        "extracted_at",
    )


def bridge_household_members(groups: DataFrame) -> DataFrame:
    """One row per household and Patient member; a member is inactive only if every listing says so."""
    members = household_groups(groups).select(
        F.col("resource_id").alias("household_id"), F.explode(F.col("r")["member"]).alias("m")
    ).select(
        "household_id",
        ref_type(F.col("m.entity.reference")).alias("member_type"),
        ref_id(F.col("m.entity.reference")).alias("patient_id"),
        tolerant_bool(F.col("m.inactive"), False).alias("inactive"),
    ).where((F.col("member_type") == "Patient") & F.col("patient_id").isNotNull())
    return members.groupBy("household_id", "patient_id").agg(F.bool_and("inactive").alias("inactive"))


def dim_households(households: DataFrame, bridge: DataFrame, locations: DataFrame) -> DataFrame:
    """Households with their active-member count (0 when none) and reporting facility.

    Members are counted before the join, so a large household adds one row.
    """
    counts = bridge.where(~F.col("inactive")).groupBy("household_id").agg(
        F.countDistinct("patient_id").alias("active_member_count"))
    facility = locations.select("location_id", "reporting_facility_name", "reporting_dhis2_orgunit_uid")
    return (
        households.join(counts, "household_id", "left")
        .join(facility, "location_id", "left")
        .select(
            "household_id", "household_name", "is_active", "location_id",
            F.coalesce("active_member_count", F.lit(0)).cast("long").alias("active_member_count"),
            "reporting_facility_name", "reporting_dhis2_orgunit_uid",
        )
    )


def household_sizes(households: DataFrame, bridge: DataFrame) -> DataFrame:
    """Members per household, inactive ones included; 0 for an empty household."""
    counts = bridge.groupBy("household_id").agg(F.count(F.lit(1)).alias("member_count"))
    return households.join(counts, "household_id", "left").select(
        "household_id", "household_name", F.coalesce("member_count", F.lit(0)).cast("long").alias("member_count")
    )


def patient_households(households: DataFrame, bridge: DataFrame) -> DataFrame:
    """Each patient's household: an active household listing them as an active member.

    With several, the latest extracted household wins, then the lowest id.
    The choice is a partial-aggregated ``max`` so a patient listed in many
    households never needs a sort of all of them.
    """
    active_links = bridge.where(~F.col("inactive")).select("household_id", "patient_id")
    candidates = active_links.join(
        households.where(F.col("is_active")).select("household_id", "location_id", "extracted_at"), "household_id"
    )
    best = candidates.groupBy("patient_id").agg(
        F.min_by(F.struct("household_id", "location_id"),
                 F.struct((-F.unix_micros("extracted_at")).alias("a"), F.col("household_id").alias("b"))).alias("h"),
    )
    return best.select("patient_id", F.col("h.household_id").alias("household_id"),
                       F.col("h.location_id").alias("household_location_id"))


#: What households and patients take from their location.
PLACE_COLUMNS = ("region_name", "district_name", "county_name", "subcounty_name", "parish_name", "health_facility_name",
                 "village_name", "reporting_facility_name", "reporting_dhis2_orgunit_uid")


def dim_patients(patients: DataFrame, households: DataFrame, bridge: DataFrame, locations: DataFrame,
                 as_of) -> DataFrame:
    """The patient dimension: name, phone, household, ages at ``as_of``, deceased and geography."""
    return with_ages(placed_patients(patients, households, bridge, locations), as_of)


def with_ages(patients: DataFrame, as_of) -> DataFrame:
    """Add days, completed months and years of age at ``as_of``, the age group and whether of reproductive age."""
    day = F.lit(as_of).cast("date")
    return patients.select(
        "*",
        ages.age_days("birth_date", day).cast("int").alias("age_days"),
        ages.age_months("birth_date", day).alias("age_months"),
        ages.age_years("birth_date", day).alias("age_years"),
        ages.age_group("birth_date", day).alias("age_group"),
        ages.is_reproductive_age("gender", "birth_date", day).alias("is_reproductive_age"),
    )


def placed_patients(patients: DataFrame, households: DataFrame, bridge: DataFrame, locations: DataFrame) -> DataFrame:
    """The patient dimension without ages, which change every day: each patient with household and geography."""
    home = patient_households(households, bridge)
    geo = locations.select(F.col("location_id").alias("_loc"), *PLACE_COLUMNS)
    joined = patients.join(home, "patient_id", "left").withColumn(
        "location_id", F.coalesce("household_location_id", "location_tag_id"))
    joined = joined.join(geo, joined["location_id"] == geo["_loc"], "left")
    return joined.select(
        "patient_id", "full_name", "gender", "birth_date", "is_active", "is_deceased", "phone",
        "household_id", "location_id", "district_name", "health_facility_name", "village_name",
        "reporting_facility_name", "practitioner_tag_id",
        "reporting_dhis2_orgunit_uid", "care_team_tag_id", "organization_tag_id", "location_tag_id",
        "deceased_at", "official_identifier", "secondary_identifier", "region_name", "county_name",
        "subcounty_name", "parish_name",
    )


CLIENT_DIMENSION_COLUMNS = (
    "patient_id", "full_name", "gender", "birth_date", "is_active", "is_deceased", "phone", "age_days",
    "age_months", "age_years", "age_group", "household_id", "location_id", "district_name",
    "health_facility_name", "village_name", "reporting_facility_name", "practitioner_tag_id",
)


def caregiver_contacts(related_persons: DataFrame) -> DataFrame:
    """Caregiver name (``name[0].text``, else the joined name) and first phone, per linked patient."""
    r = F.col("r")
    phones = F.filter(r["telecom"], lambda t: F.trim(t["value"]) != "")
    return related_persons.select(
        F.col("resource_id").alias("related_person_id"),
        ref_id(r["patient"]["reference"]).alias("patient_id"),
        F.coalesce(first_of(r["name"])["text"], human_name(r["name"])).alias("caregiver_name"),
        F.get(phones, 0)["value"].alias("caregiver_phone"),
        first_coding(first_of(r["relationship"]))["code"].alias("relationship_code"),
        tolerant_bool(r["active"], True).alias("is_active"),
    ).where(F.col("patient_id").isNotNull())
