"""Clinical facts: observations and their components, conditions, flags, encounters, links.

Each fact is a projection of the current resource; subjects are routed by
the referenced resource type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthloom import settings
from healthloom.functions.fhir import (
    first_coding,
    first_of,
    ref_id,
    ref_type,
    strict_timestamp,
    tag_code,
    to_decimal,
    tolerant_bool,
)

OBSERVATION_COLUMNS = (
    "observation_id", "status", "patient_id", "group_id", "location_id", "encounter_id", "code_system", "code",
    "code_display", "code_text", "category_1_code", "category_2_code", "effective_at", "issued_at",
    "value_string", "value_boolean", "value_quantity", "value_unit", "value_code", "practitioner_tag_id",
    "location_tag_id", "version_id", "last_updated", "extracted_at",
)

COMPONENT_COLUMNS = (
    "observation_id", "component_index", "component_system", "component_code", "component_display",
    "component_text", "value_string", "value_boolean", "value_quantity", "value_unit", "value_code",
    "value_datetime",
)

CONDITION_COLUMNS = (
    "condition_id", "patient_id", "encounter_id", "code_system", "code", "code_display", "code_text",
    "clinical_status", "verification_status", "is_active", "start_at", "end_at", "extracted_at",
)

FLAG_COLUMNS = (
    "flag_id", "patient_id", "group_id", "author_id", "status", "code_system", "code", "code_display",
    "category_code", "period_start", "period_end", "location_tag_id", "extracted_at",
)


def _routed(ref, type_name: str):
    return F.when(ref_type(ref) == type_name, ref_id(ref))


def fact_observations(observations: DataFrame) -> DataFrame:
    """One row per current Observation, typed and routed by subject type."""
    r = F.col("r")
    subject = r["subject"]["reference"]
    coding = first_coding(r["code"])
    location_tag = tag_code(r["meta"]["tag"], settings.TAG_LOCATION)
    return observations.select(
        F.col("resource_id").alias("observation_id"),
        r["status"].alias("status"),
        _routed(subject, "Patient").alias("patient_id"),
        _routed(subject, "Group").alias("group_id"),
        F.coalesce(_routed(subject, "Location"), location_tag).alias("location_id"),
        ref_id(r["encounter"]["reference"]).alias("encounter_id"),
        coding["system"].alias("code_system"),
        coding["code"].alias("code"),
        coding["display"].alias("code_display"),
        r["code"]["text"].alias("code_text"),
        first_coding(F.get(r["category"], 0))["code"].alias("category_1_code"),
        first_coding(F.get(r["category"], 1))["code"].alias("category_2_code"),
        strict_timestamp(r["effectiveDateTime"]).alias("effective_at"),
        strict_timestamp(r["issued"]).alias("issued_at"),
        r["valueString"].alias("value_string"),
        tolerant_bool(r["valueBoolean"], None).alias("value_boolean"),
        to_decimal(r["valueQuantity"]["value"]).alias("value_quantity"),
        r["valueQuantity"]["unit"].alias("value_unit"),
        first_coding(r["valueCodeableConcept"])["code"].alias("value_code"),
        tag_code(r["meta"]["tag"], settings.TAG_PRACTITIONER).alias("practitioner_tag_id"),
        location_tag.alias("location_tag_id"),
        "version_id",
        "last_updated",
        "extracted_at",
    )


def fact_observation_components(observations: DataFrame) -> DataFrame:
    """One row per component of the current observation version, 1-based and typed."""
    exploded = observations.select(
        F.col("resource_id").alias("observation_id"), F.posexplode(F.col("r")["component"]).alias("pos", "c")
    )
    c = F.col("c")
    coding = first_coding(c["code"])
    return exploded.select(
        "observation_id",
        (F.col("pos") + 1).cast("int").alias("component_index"),
        coding["system"].alias("component_system"),
        coding["code"].alias("component_code"),
        coding["display"].alias("component_display"),
        c["code"]["text"].alias("component_text"),
        c["valueString"].alias("value_string"),
        tolerant_bool(c["valueBoolean"], None).alias("value_boolean"),
        to_decimal(c["valueQuantity"]["value"]).alias("value_quantity"),
        c["valueQuantity"]["unit"].alias("value_unit"),
        first_coding(c["valueCodeableConcept"])["code"].alias("value_code"),
        strict_timestamp(c["valueDateTime"]).alias("value_datetime"),
    )


def fact_conditions(conditions: DataFrame) -> DataFrame:
    """One row per condition with statuses, active flag and derived start and end times."""
    r = F.col("r")
    coding = first_coding(r["code"])
    clinical = first_coding(r["clinicalStatus"])["code"]
    return conditions.select(
        F.col("resource_id").alias("condition_id"),
        _routed(r["subject"]["reference"], "Patient").alias("patient_id"),
        ref_id(r["encounter"]["reference"]).alias("encounter_id"),
        coding["system"].alias("code_system"),
        coding["code"].alias("code"),
        coding["display"].alias("code_display"),
        r["code"]["text"].alias("code_text"),
        clinical.alias("clinical_status"),
        first_coding(r["verificationStatus"])["code"].alias("verification_status"),
        (clinical.isNull() | clinical.isin("active", "recurrence", "relapse")).alias("is_active"),
        F.coalesce(strict_timestamp(r["onsetDateTime"]), strict_timestamp(r["recordedDate"]),
                   F.col("last_updated")).alias("start_at"),
        F.coalesce(
            strict_timestamp(r["abatementDateTime"]),
            F.when(clinical.isin("inactive", "resolved", "remission"), F.col("last_updated")),
        ).alias("end_at"),
        "extracted_at",
        tag_code(r["meta"]["tag"], settings.TAG_LOCATION).alias("location_tag_id"),
        tag_code(r["meta"]["tag"], settings.TAG_PRACTITIONER).alias("practitioner_tag_id"),
    )


def fact_flags(flags: DataFrame) -> DataFrame:
    """One row per flag: subject routed to patient or group, author, code, category, period."""
    r = F.col("r")
    subject = r["subject"]["reference"]
    coding = first_coding(r["code"])
    return flags.select(
        F.col("resource_id").alias("flag_id"),
        _routed(subject, "Patient").alias("patient_id"),
        _routed(subject, "Group").alias("group_id"),
        ref_id(r["author"]["reference"]).alias("author_id"),
        r["status"].alias("status"),
        coding["system"].alias("code_system"),
        coding["code"].alias("code"),
        coding["display"].alias("code_display"),
        first_coding(first_of(r["category"]))["code"].alias("category_code"),
        strict_timestamp(r["period"]["start"]).alias("period_start"),
        strict_timestamp(r["period"]["end"]).alias("period_end"),
        tag_code(r["meta"]["tag"], settings.TAG_LOCATION).alias("location_tag_id"),
        "extracted_at",
    )


def fact_encounters(encounters: DataFrame) -> DataFrame:
    """One row per encounter: patient, first participant, provider, first location, codings, period, tags."""
    r = F.col("r")
    klass = r["class"]
    type_coding = first_coding(first_of(r["type"]))
    service = first_coding(r["serviceType"])
    reason = first_coding(first_of(r["reasonCode"]))
    tags = r["meta"]["tag"]
    return encounters.select(
        F.col("resource_id").alias("encounter_id"),
        r["status"].alias("status"),
        _routed(r["subject"]["reference"], "Patient").alias("patient_id"),
        ref_id(first_of(r["participant"])["individual"]["reference"]).alias("participant_id"),
        ref_id(r["serviceProvider"]["reference"]).alias("service_provider_id"),
        ref_id(first_of(r["location"])["location"]["reference"]).alias("location_id"),
        klass["system"].alias("class_system"), klass["code"].alias("class_code"),
        klass["display"].alias("class_display"),
        type_coding["system"].alias("type_system"), type_coding["code"].alias("type_code"),
        type_coding["display"].alias("type_display"), first_of(r["type"])["text"].alias("type_text"),
        service["code"].alias("service_type_code"), service["display"].alias("service_type_display"),
        reason["code"].alias("reason_code"), reason["display"].alias("reason_display"),
        strict_timestamp(r["period"]["start"]).alias("period_start"),
        strict_timestamp(r["period"]["end"]).alias("period_end"),
        tag_code(tags, settings.TAG_PRACTITIONER).alias("practitioner_tag_id"),
        tag_code(tags, settings.TAG_CARE_TEAM).alias("care_team_tag_id"),
        tag_code(tags, settings.TAG_ORGANISATION).alias("organization_tag_id"),
        tag_code(tags, settings.TAG_LOCATION).alias("location_tag_id"),
        "last_updated",
        "extracted_at",
    )


# Single-reference paths and array paths read by the link table.
SINGLE_REFERENCE_PATHS = (
    "subject", "encounter", "author", "partOf", "managingEntity", "organization", "participatingOrganization",
    "practitioner",
)


def reference_edges(current: DataFrame) -> DataFrame:
    """Every reference string of a current resource as a typed link.

    ``current`` carries resource_type, resource_id and ``refs`` (the resource
    parsed with the reference schema).  One row per non-NULL reference.
    """
    refs = F.col("refs")
    entries = [
        F.array(F.struct(F.lit(p).alias("path"), F.lit(1).alias("ordinal"), refs[p]["reference"].alias("reference")))
        for p in SINGLE_REFERENCE_PATHS
    ]

    def indexed(arr, path: str, pick):
        return F.transform(arr, lambda x, i: F.struct(F.lit(path).alias("path"), (i + 1).alias("ordinal"),
                                                       pick(x).alias("reference")))

    entries += [
        indexed(refs["location"], "location[*]", lambda x: x["reference"]),
        indexed(refs["location"], "location[*].location", lambda x: x["location"]["reference"]),
        indexed(refs["managingOrganization"], "managingOrganization[*]", lambda x: x["reference"]),
        indexed(refs["participant"], "participant[*].member", lambda x: x["member"]["reference"]),
        indexed(refs["member"], "member[*].entity", lambda x: x["entity"]["reference"]),
        indexed(refs["performer"], "performer[*]", lambda x: x["reference"]),
    ]
    edge_type = _edge_array_type()
    all_refs = F.flatten(F.array(*[F.coalesce(e.cast(edge_type), F.array().cast(edge_type)) for e in entries]))
    return current.select(
        F.col("resource_type").alias("source_type"),
        F.col("resource_id").alias("source_id"),
        F.inline(all_refs),
    ).where(F.col("reference").isNotNull()).select(
        "source_type", "source_id", "path", F.col("ordinal").cast("int").alias("ordinal"), "reference",
        ref_type("reference").alias("target_type"), ref_id("reference").alias("target_id"),
    )


def _edge_array_type() -> T.ArrayType:
    return T.ArrayType(T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("reference", T.StringType()),
    ]))
