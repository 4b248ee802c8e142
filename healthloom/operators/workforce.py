"""Workforce: staged practitioners, roles, care teams, team membership and assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthloom import settings
from healthloom.functions.fhir import first_coding, first_of, identifier_by_use, ref_id, ref_type, tolerant_bool


def stg_practitioners(practitioners: DataFrame) -> DataFrame:
    """Name, gender, active (default true), first phone and first identifier of each use."""
    r = F.col("r")
    n = first_of(r["name"])
    full = F.trim(F.concat_ws(" ", F.array_join(n["given"], " "), n["family"]))
    return practitioners.select(
        F.col("resource_id").alias("practitioner_id"),
        F.when(full != "", full).alias("practitioner_name"),
        n["family"].alias("family_name"),
        F.get(n["given"], 0).alias("given_name"),
        r["gender"].alias("gender"),
        tolerant_bool(r["active"], True).alias("is_active"),
        first_of(r["telecom"])["value"].alias("phone_number"),
        identifier_by_use(r["identifier"], "official", "first").alias("official_identifier"),
        identifier_by_use(r["identifier"], "secondary", "first").alias("secondary_identifier"),
        "version_id",
        "last_updated",
        "extracted_at",
    )


def stg_organizations(organizations: DataFrame) -> DataFrame:
    """Organizations from Organization resources: name, first alias, type coding, parent, active."""
    r = F.col("r")
    t = first_coding(first_of(r["type"]))
    return organizations.select(
        F.col("resource_id").alias("organization_id"),
        r["name"].alias("organization_name"),
        first_of(r["alias"]).alias("alias"),
        t["system"].alias("type_system"),
        t["code"].alias("type_code"),
        t["display"].alias("type_display"),
        ref_id(r["partOf"]["reference"]).alias("parent_organization_id"),
        tolerant_bool(r["active"], True).alias("is_active"),
        "last_updated",
        "extracted_at",
    )


def organizations_from_references(affiliations: DataFrame, roles: DataFrame | None = None,
                                  teams: DataFrame | None = None) -> DataFrame:
    """Organizations known only through references, when no Organization resources are landed.

    Every referenced organization id appears once, with its greatest non-NULL
    display as the name and the resource types that refer to it.
    """
    r = F.col("r")
    refs = affiliations.select(F.explode(F.array(
        F.struct(r["organization"]["reference"].alias("ref"), r["organization"]["display"].alias("display"),
                 F.lit("organization_affiliation.organization").alias("source")),
        F.struct(r["participatingOrganization"]["reference"].alias("ref"),
                 r["participatingOrganization"]["display"].alias("display"),
                 F.lit("organization_affiliation.participatingOrganization").alias("source")),
    )).alias("x")).select("x.*")
    if roles is not None:
        refs = refs.unionByName(roles.select(
            r["organization"]["reference"].alias("ref"), r["organization"]["display"].alias("display"),
            F.lit("practitioner_role.organization").alias("source")))
    if teams is not None:
        refs = refs.unionByName(teams.select(F.explode(r["managingOrganization"]).alias("m")).select(
            F.col("m.reference").alias("ref"), F.col("m.display").alias("display"),
            F.lit("care_team.managingOrganization").alias("source")))
    return (
        refs.where(ref_type("ref") == "Organization")
        .select(ref_id("ref").alias("organization_id"), "display", "source")
        .where(F.col("organization_id").isNotNull())
        .groupBy("organization_id")
        .agg(F.max("display").alias("organization_name"),
             F.array_sort(F.collect_set("source")).alias("referenced_by"),
             F.count(F.lit(1)).alias("reference_count"))
    )


def stg_practitioner_roles(roles: DataFrame, practitioners: DataFrame) -> DataFrame:
    """Roles with resolved practitioner names and supervisor / VHT classification."""
    r = F.col("r")
    coding = first_coding(first_of(r["code"]))
    display = F.lower(F.coalesce(coding["display"], F.lit("")))
    names = practitioners.select(F.col("practitioner_id").alias("_pid"), F.col("practitioner_name").alias("_pname"))
    base = roles.select(
        F.col("resource_id").alias("practitioner_role_id"),
        ref_id(r["practitioner"]["reference"]).alias("practitioner_id"),
        r["practitioner"]["display"].alias("practitioner_display"),
        ref_id(r["organization"]["reference"]).alias("organization_id"),
        r["organization"]["display"].alias("organization_display"),
        coding["code"].alias("role_code"),
        coding["display"].alias("role_display"),
        F.coalesce((coding["code"] == settings.SUPERVISOR_ROLE_CODE) | display.contains("supervisor"),
                   F.lit(False)).alias("is_supervisor"),
        F.coalesce((coding["code"] == settings.VHT_ROLE_CODE) | display.contains("assigned practitioner"),
                   F.lit(False)).alias("is_vht"),
        tolerant_bool(r["active"], True).alias("role_active"),
        "extracted_at",
    )
    return base.join(names, base["practitioner_id"] == names["_pid"], "left").select(
        *[c for c in base.columns], F.coalesce("_pname", "practitioner_display").alias("practitioner_name")
    )


def stg_care_teams(teams: DataFrame) -> DataFrame:
    """Care teams: name, status and first managing organization."""
    r = F.col("r")
    return teams.select(
        F.col("resource_id").alias("care_team_id"),
        r["name"].alias("care_team_name"),
        r["status"].alias("status"),
        ref_id(first_of(r["managingOrganization"])["reference"]).alias("managing_organization_id"),
        "extracted_at",
    )


def bridge_care_team_members(teams: DataFrame) -> DataFrame:
    """One row per team and Practitioner / PractitionerRole member.

    A member listed twice keeps its lowest role code, then lowest role
    display (NULLs last), then earliest position.
    """
    exploded = teams.select(
        F.col("resource_id").alias("care_team_id"),
        F.posexplode(F.col("r")["participant"]).alias("pos", "p"),
    )
    coding = first_coding(first_of(F.col("p.role")))
    members = exploded.select(
        "care_team_id",
        "pos",
        ref_type(F.col("p.member.reference")).alias("member_type"),
        ref_id(F.col("p.member.reference")).alias("member_id"),
        F.col("p.member.display").alias("member_display"),
        coding["code"].alias("role_code"),
        coding["display"].alias("role_display"),
    ).where(F.col("member_type").isin("Practitioner", "PractitionerRole") & F.col("member_id").isNotNull())
    pick = F.min(F.struct(
        F.col("role_code").isNull().alias("k1"), F.col("role_code").alias("k2"),
        F.col("role_display").isNull().alias("k3"), F.col("role_display").alias("k4"),
        F.col("pos").alias("k5"), "member_display", "role_code", "role_display",
    )).alias("m")
    return members.groupBy("care_team_id", "member_type", "member_id").agg(pick).select(
        "care_team_id", "member_type", "member_id",
        F.col("m.member_display").alias("member_display"),
        F.col("m.role_code").alias("role_code"),
        F.col("m.role_display").alias("role_display"),
    )


def _assignment_key(*cols) -> F.Column:
    return F.md5(F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in cols]))


def dim_practitioner_assignments(roles: DataFrame, members: DataFrame, teams: DataFrame,
                                 affiliations: DataFrame) -> DataFrame:
    """Each role linked through care teams and organizations to active affiliation locations.

    ``roles`` is ``stg_practitioner_roles``; ``members`` the team bridge;
    ``teams`` the staged teams; ``affiliations`` the affiliation dimension.
    """
    by_role = members.where(F.col("member_type") == "PractitionerRole").select(
        "care_team_id", F.col("member_id").alias("practitioner_role_id"))
    by_practitioner = members.where(F.col("member_type") == "Practitioner").select(
        "care_team_id", F.col("member_id").alias("_practitioner_id"))
    via_practitioner = by_practitioner.join(
        roles.select("practitioner_role_id", F.col("practitioner_id").alias("_practitioner_id")),
        "_practitioner_id").select("care_team_id", "practitioner_role_id")
    role_teams = by_role.unionByName(via_practitioner).distinct()

    team_orgs = teams.select("care_team_id", F.col("managing_organization_id").alias("_team_org"))
    linked = (
        roles.join(role_teams, "practitioner_role_id", "left")
        .join(team_orgs, "care_team_id", "left")
        .withColumn("organization_id", F.coalesce("_team_org", "organization_id"))
    )
    active = affiliations.where(F.col("is_active") & F.col("location_id").isNotNull())
    org_locations = (
        active.select(F.col("organization_id").alias("_org"), "location_id")
        .unionByName(active.select(F.col("participating_organization_id").alias("_org"), "location_id"))
        .where(F.col("_org").isNotNull())
        .distinct()
    )
    located = linked.join(org_locations, linked["organization_id"] == org_locations["_org"], "left").drop("_org")
    keyed = located.select(
        "practitioner_role_id", "practitioner_id", "practitioner_name", "care_team_id", "organization_id",
        "location_id", "is_supervisor", "is_vht", "role_active",
    ).distinct()
    user_type = (
        F.when(F.col("location_id").isNull(), "web_admin")
        .when(F.col("is_supervisor"), "supervisor")
        .otherwise("vht")
    )
    return keyed.select(
        _assignment_key("practitioner_role_id", "care_team_id", "organization_id", "location_id").alias("assignment_id"),
        "practitioner_role_id", "practitioner_id", "practitioner_name", "care_team_id", "organization_id",
        "location_id", user_type.alias("user_type"), "is_supervisor", "is_vht", "role_active",
    )
