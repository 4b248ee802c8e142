"""Community event-based surveillance (CEBS): report components and one row per report.

The component pivot runs on each report's own component array with
higher-order functions, so building the report table needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthloom import settings
from healthloom.functions.fhir import first_coding, first_of, ref_id, ref_type, strict_timestamp, tag_code


def cebs_reports(observations: DataFrame) -> DataFrame:
    """Current surveillance observations (signal or no-signal category)."""
    cat = first_coding(first_of(F.col("r")["category"]))
    return observations.where(
        (cat["system"] == settings.CEBS_CATEGORY_SYSTEM)
        & cat["code"].isin(settings.CEBS_SIGNAL_CATEGORY, settings.CEBS_NO_SIGNAL_CATEGORY)
    )


def component_display_value(c) -> F.Column:
    """A component's value as text: string, coded display, coded text, quantity, boolean, datetime."""
    concept = c["valueCodeableConcept"]
    return F.coalesce(
        c["valueString"],
        first_coding(concept)["display"],
        concept["text"],
        c["valueQuantity"]["value"],
        c["valueBoolean"],
        c["valueDateTime"],
    )


def cebs_observation_components(observations: DataFrame) -> DataFrame:
    """One row per component of each surveillance report, with its display value."""
    exploded = cebs_reports(observations).select(
        F.col("resource_id").alias("observation_id"), F.posexplode(F.col("r")["component"]).alias("pos", "c")
    )
    coding = first_coding(F.col("c.code"))
    return exploded.select(
        "observation_id",
        (F.col("pos") + 1).cast("int").alias("component_index"),
        coding["system"].alias("component_system"),
        coding["code"].alias("component_code"),
        component_display_value(F.col("c")).alias("display_value"),
        F.col("c.valueString").alias("value_string"),
        F.col("c.valueQuantity.value").alias("value_quantity"),
        strict_timestamp(F.col("c.valueDateTime")).alias("value_datetime"),
    )


def _has_code(code: str):
    """Predicate on a component: its first coding has ``code``."""
    def predicate(c):
        return first_coding(c["code"])["code"] == code
    return predicate


def status_label(status, category_code) -> F.Column:
    """Report status as shown: awaiting verification, verified threat, no signal or dismissed."""
    final = status == "final"
    return (
        F.when(status == "preliminary", settings.CEBS_STATUS_LABELS["preliminary"])
        .when(final & (category_code == settings.CEBS_SIGNAL_CATEGORY), "verified_threat")
        .when(final & (category_code == settings.CEBS_NO_SIGNAL_CATEGORY), "no_signal")
        .when(status == "cancelled", settings.CEBS_STATUS_LABELS["cancelled"])
        .otherwise(status)
    )


CEBS_COLUMNS = (
    "observation_id", "status", "status_label", "has_signal", "signal_code", "signal_label",
    "signal_description", "location_id", "effective_at",
    *[c.replace("-", "_") for c in settings.CEBS_COMPONENT_CODES],
)


def fact_cebs_observations(observations: DataFrame) -> DataFrame:
    """One row per surveillance report with at least one component, key components as columns."""
    r = F.col("r")
    cat_code = first_coding(first_of(r["category"]))["code"]
    subject = r["subject"]["reference"]
    comps = r["component"]
    pivoted = [
        F.array_max(F.transform(F.filter(comps, _has_code(code)), component_display_value)).alias(code.replace("-", "_"))
        for code in settings.CEBS_COMPONENT_CODES
    ]
    coding = first_coding(r["code"])
    return cebs_reports(observations).where(F.size(comps) > 0).select(
        F.col("resource_id").alias("observation_id"),
        r["status"].alias("status"),
        status_label(r["status"], cat_code).alias("status_label"),
        (cat_code == settings.CEBS_SIGNAL_CATEGORY).alias("has_signal"),
        coding["code"].alias("signal_code"),
        coding["display"].alias("signal_label"),
        r["valueString"].alias("signal_description"),
        F.coalesce(F.when(ref_type(subject) == "Location", ref_id(subject)),
                   tag_code(r["meta"]["tag"], settings.TAG_LOCATION)).alias("location_id"),
        strict_timestamp(r["effectiveDateTime"]).alias("effective_at"),
        *pivoted,
    )
