"""Explicit schemas of the landed tables and of the FHIR resources.

Every leaf is declared as text and cast later, so a dirty value cannot spoil
its row.  A JSON number or boolean read as text keeps its literal spelling,
and a nested form ``item`` array declared as text keeps its JSON, which lets
the form flattener walk any depth without a recursive schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()


def _struct(*fields) -> T.StructType:
    return T.StructType([f if isinstance(f, T.StructField) else T.StructField(f, S) for f in fields])


def _field(name, dtype) -> T.StructField:
    return T.StructField(name, dtype)


def _arr(dtype) -> T.ArrayType:
    return T.ArrayType(dtype)


# Envelope of every replicated raw_* table.
RAW_ENVELOPE = T.StructType([
    T.StructField("id", S),
    T.StructField("resource", S),
    T.StructField("_airbyte_extracted_at", T.TimestampType()),
    T.StructField("_airbyte_raw_id", S),
    T.StructField("_airbyte_meta", S),
])

# The hand-maintained location mapping sheet: thirteen text columns.
SEED_COLUMNS = (
    "location_id",
    "location_name",
    "region_name",
    "district_name",
    "county_name",
    "subcounty_name",
    "parish_name",
    "health_facility_name",
    "village_name",
    "reporting_facility_name",
    "reporting_dhis2_orgunit_uid",
    "is_active",
    "notes",
)
SEED_SCHEMA = T.StructType([T.StructField(c, S) for c in SEED_COLUMNS])

CODING = _struct("system", "code", "display")
CONCEPT = _struct(_field("coding", _arr(CODING)), "text")
REF = _struct("reference", "display")
PERIOD = _struct("start", "end")
IDENT = _struct("use", "system", "value")
TELECOM = _struct("system", "use", "value")
NAME = _struct("use", "text", "family", _field("given", _arr(S)), "prefix")
META = _struct("versionId", "lastUpdated", _field("tag", _arr(CODING)))
QUANTITY = _struct("value", "unit", "system", "code")

HEADER = _struct("resourceType", "id", _field("meta", META))


def _resource(*fields) -> T.StructType:
    return _struct("resourceType", "id", _field("meta", META), *fields)


VALUE_FIELDS = (
    "valueString",
    "valueBoolean",
    "valueDateTime",
    _field("valueQuantity", QUANTITY),
    _field("valueCodeableConcept", CONCEPT),
)

LOCATION = _resource(
    "name", "status", _field("type", _arr(CONCEPT)), _field("partOf", REF),
    _field("position", _struct("latitude", "longitude")),
)
ORGANIZATION = _resource(
    "name", "active", _field("alias", _arr(S)), _field("type", _arr(CONCEPT)), _field("partOf", REF),
)
ORGANIZATION_AFFILIATION = _resource(
    "active", _field("organization", REF), _field("participatingOrganization", REF),
    _field("location", _arr(REF)), _field("code", _arr(CONCEPT)),
)
PRACTITIONER = _resource(
    "active", "gender", _field("name", _arr(NAME)), _field("telecom", _arr(TELECOM)),
    _field("identifier", _arr(IDENT)),
)
PRACTITIONER_ROLE = _resource(
    "active", _field("practitioner", REF), _field("organization", REF), _field("code", _arr(CONCEPT)),
)
CARE_TEAM = _resource(
    "name", "status", _field("managingOrganization", _arr(REF)),
    _field("participant", _arr(_struct(_field("member", REF), _field("role", _arr(CONCEPT))))),
)
PATIENT = _resource(
    "active", "gender", "birthDate", "deceasedBoolean", "deceasedDateTime",
    _field("name", _arr(NAME)), _field("telecom", _arr(TELECOM)), _field("identifier", _arr(IDENT)),
)
GROUP = _resource(
    "name", "type", "active", "actual", _field("code", CONCEPT), _field("managingEntity", REF),
    _field("member", _arr(_struct(_field("entity", REF), "inactive"))),
    _field("identifier", _arr(IDENT)),
    _field("characteristic", _arr(_struct(_field("code", CONCEPT), _field("valueCodeableConcept", CONCEPT)))),
)
CONDITION = _resource(
    _field("subject", REF), _field("encounter", REF), _field("code", CONCEPT),
    _field("clinicalStatus", CONCEPT), _field("verificationStatus", CONCEPT), _field("category", _arr(CONCEPT)),
    _field("severity", CONCEPT), "recordedDate", "onsetDateTime", "abatementDateTime",
)
FLAG = _resource(
    "status", _field("subject", REF), _field("encounter", REF), _field("author", REF),
    _field("code", CONCEPT), _field("category", _arr(CONCEPT)), _field("period", PERIOD),
)
COMPONENT = _struct(_field("code", CONCEPT), *VALUE_FIELDS)
OBSERVATION = _resource(
    "status", _field("subject", REF), _field("encounter", REF), _field("performer", _arr(REF)),
    _field("code", CONCEPT), _field("category", _arr(CONCEPT)), "effectiveDateTime", "issued",
    *VALUE_FIELDS, _field("component", _arr(COMPONENT)),
)
QUESTIONNAIRE_RESPONSE = _resource(
    "questionnaire", "status", "authored", _field("subject", REF), _field("encounter", REF),
    _field("author", REF), "item",
)
ENCOUNTER = _resource(
    "status", _field("subject", REF), _field("participant", _arr(_struct(_field("individual", REF)))),
    _field("serviceProvider", REF), _field("location", _arr(_struct(_field("location", REF)))),
    _field("class", CODING), _field("type", _arr(CONCEPT)), _field("serviceType", CONCEPT),
    _field("reasonCode", _arr(CONCEPT)), _field("period", PERIOD),
)
RELATED_PERSON = _resource(
    "active", _field("patient", REF), _field("name", _arr(NAME)), _field("telecom", _arr(TELECOM)),
    _field("relationship", _arr(CONCEPT)),
)

# One form item: its nested items stay JSON text and are parsed level by level.
ANSWER = _struct(
    "valueString", "valueDate", "valueDateTime", "valueBoolean", "valueInteger", "valueDecimal",
    _field("valueCoding", CODING), _field("valueReference", REF),
)
FORM_ITEM = _struct("linkId", "text", _field("answer", _arr(ANSWER)), "item")
FORM_ITEMS = _arr(FORM_ITEM)
# The same with only what doses are read from; texts of questions are passed over.
DOSE_ITEMS = _arr(_struct("linkId", _field("answer", _arr(_struct(
    "valueString", "valueDate", "valueBoolean", _field("valueCoding", _struct("code")), _field("valueReference", _struct("display"))))), "item"))

# Every reference field read by the link table, in one schema for all types.
REFERENCE_FIELDS = _resource(
    _field("subject", REF), _field("encounter", REF), _field("author", REF), _field("partOf", REF),
    _field("managingEntity", REF), _field("organization", REF), _field("participatingOrganization", REF),
    _field("practitioner", REF),
    _field("location", _arr(_struct("reference", "display", _field("location", REF)))),
    _field("managingOrganization", _arr(REF)),
    _field("participant", _arr(_struct(_field("member", REF)))),
    _field("member", _arr(_struct(_field("entity", REF)))),
    _field("performer", _arr(REF)),
)

# Raw table name (without 'raw_') to the schema of its resource.
RESOURCE_SCHEMAS = {
    "location": LOCATION,
    "organization": ORGANIZATION,
    "organization_affiliation": ORGANIZATION_AFFILIATION,
    "practitioner": PRACTITIONER,
    "practitioner_role": PRACTITIONER_ROLE,
    "care_team": CARE_TEAM,
    "patient": PATIENT,
    "group": GROUP,
    "condition": CONDITION,
    "flag": FLAG,
    "observation": OBSERVATION,
    "questionnaire_response": QUESTIONNAIRE_RESPONSE,
    "encounter": ENCOUNTER,
    "related_person": RELATED_PERSON,
}

# The raw tables a deployment lands, in refresh order.
RAW_TABLES = (
    "location",
    "organization_affiliation",
    "practitioner",
    "practitioner_role",
    "care_team",
    "patient",
    "group",
    "condition",
    "flag",
    "observation",
    "questionnaire_response",
)
