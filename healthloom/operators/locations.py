"""Location hierarchy: staged locations, the jurisdiction tree and the location dimension.

The tree is walked by pointer doubling: every location looks up its ancestors
at once, and twice as far in each pass, so a deep tree takes few joins.
Orphans, cycles and whatever hangs below them never reach a root and drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthloom import settings
from healthloom.functions.fhir import first_coding, first_of, ref_id, to_decimal, tolerant_bool
from healthloom.runtime import stored
from healthloom.sources.schemas import SEED_COLUMNS

# ---------------------------------------------------------------------------
# Seed sheet
# ---------------------------------------------------------------------------


def clean_seed(seed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean the location-mapping sheet; return (accepted, rejected).

    Each column is trimmed and blanks become NULL; ``is_active`` is lower-cased
    and defaults to 'active'.  Identical cleaned rows collapse to one.  Rows
    without a location id are rejected, and so are all rows of an id that
    carries two different cleaned rows.
    """
    cleaned_cols = []
    for c in SEED_COLUMNS:
        v = F.trim(F.col(c))
        v = F.when(v == "", F.lit(None).cast("string")).otherwise(v)
        if c == "is_active":
            v = F.coalesce(F.lower(v), F.lit("active"))
        cleaned_cols.append(v.alias(c))
    cleaned = seed.select(*cleaned_cols)
    distinct_rows = cleaned.distinct()
    conflicts = (
        distinct_rows.where(F.col("location_id").isNotNull())
        .groupBy("location_id").agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1).select("location_id", F.lit(True).alias("_conflict"))
    )
    flagged = distinct_rows.join(conflicts, "location_id", "left")
    accepted = flagged.where(F.col("location_id").isNotNull() & F.col("_conflict").isNull()).drop("_conflict")
    rejected = (
        cleaned.join(conflicts, "location_id", "left")
        .where(F.col("location_id").isNull() | F.col("_conflict").isNotNull())
        .select(
            *SEED_COLUMNS,
            F.when(F.col("location_id").isNull(), "missing_location_id").otherwise("conflicting_rows").alias("reason"),
        )
    )
    return accepted.select(*SEED_COLUMNS), rejected


def merge_seed(accepted: DataFrame, stored: DataFrame | None, run_time) -> DataFrame:
    """Upsert cleaned seed rows into the stored seed table by location id.

    An existing id takes the new values and keeps its first ``loaded_at``; ids
    absent from the sheet stay; new ids get ``run_time``.
    """
    new_rows = accepted.withColumn("_run_time", F.lit(run_time).cast("timestamp"))
    if stored is None:
        return new_rows.select(*SEED_COLUMNS, F.col("_run_time").alias("loaded_at"))
    first_load = stored.select("location_id", F.col("loaded_at").alias("_first"))
    updated = new_rows.join(first_load, "location_id", "left").select(
        *SEED_COLUMNS, F.coalesce("_first", "_run_time").alias("loaded_at")
    )
    kept = stored.join(accepted.select("location_id"), "location_id", "left_anti").select(*SEED_COLUMNS, "loaded_at")
    return updated.unionByName(kept)


def active_mappings(seed: DataFrame) -> DataFrame:
    """Seed rows that map a location: active status and a non-blank DHIS2 UID."""
    uid = F.trim("reporting_dhis2_orgunit_uid")
    return seed.where(
        (F.lower(F.coalesce(F.trim("is_active"), F.lit("active"))) == "active") & uid.isNotNull() & (uid != "")
    ).select("location_id", "reporting_facility_name", F.col("reporting_dhis2_orgunit_uid"))


# ---------------------------------------------------------------------------
# Staged locations and the tree
# ---------------------------------------------------------------------------


def stg_locations(locations: DataFrame) -> DataFrame:
    """One row per current Location: name, status, type, parent, coordinates, household flag.

    ``locations`` holds current rows with the parsed resource in column ``r``.
    """
    r = F.col("r")
    type_coding = first_coding(first_of(r["type"]))
    type_code = type_coding["code"]
    household = F.coalesce(type_code == settings.HOUSEHOLD_LOCATION_TYPE, F.lit(False))
    return locations.select(
        F.col("resource_id").alias("location_id"),
        r["name"].alias("location_name"),
        r["status"].alias("status"),
        type_code.alias("type_code"),
        type_coding["display"].alias("type_display"),
        ref_id(r["partOf"]["reference"]).alias("parent_location_id"),
        r["partOf"]["display"].alias("parent_display"),
        to_decimal(r["position"]["latitude"]).alias("latitude"),
        to_decimal(r["position"]["longitude"]).alias("longitude"),
        household.alias("is_household"),
        (~household).alias("is_jurisdiction"),
        "version_id",
        "last_updated",
        "extracted_at",
    )


def walk_tree(edges: DataFrame) -> DataFrame:
    """Depth, id path and name path of every node reachable from a parentless root.

    ``edges`` has location_id, location_name, parent_location_id.  Every node
    starts with itself as its path and its parent as the next stop.  In each
    pass it takes over the path and the next stop of the node where it stands,
    so paths double in length and a tree of n levels takes about log2(n)
    joins.  Nodes whose next stop does not exist, or already lies on their own
    path (a cycle), are dropped, and with them all that stand on them.
    """
    on_the_way = F.col("_next").isNotNull()
    no_cycle = ~on_the_way | ~F.array_contains("id_path", F.col("_next"))
    columns = ("location_id", "location_name", "parent_location_id", "id_path", "name_path", "_next")
    nodes = stored(edges.select(
        "location_id", "location_name", "parent_location_id", F.array("location_id").alias("id_path"),
        F.array("location_name").alias("name_path"), F.col("parent_location_id").alias("_next"),
    ).where(no_cycle), "location-paths")
    while not nodes.where(on_the_way).isEmpty():
        stops = nodes.select(F.col("location_id").alias("_stop"), F.col("id_path").alias("_ids"),
                             F.col("name_path").alias("_names"), F.col("_next").alias("_after"))
        moved = nodes.where(on_the_way).join(stops, F.col("_next") == F.col("_stop")).select(
            "location_id", "location_name", "parent_location_id", F.concat("_ids", "id_path").alias("id_path"),
            F.concat("_names", "name_path").alias("name_path"), F.col("_after").alias("_next"))
        nodes = stored(nodes.where(~on_the_way).unionByName(moved.where(no_cycle)).select(*columns), "location-paths")
    return nodes.select("location_id", "location_name", "parent_location_id", F.size("id_path").alias("depth"), "id_path", "name_path")


def location_tree(stg: DataFrame, seed: DataFrame) -> DataFrame:
    """Reachable jurisdictions with id and name paths, depth, leaf flag and own DHIS2 mapping.

    A node's mapping comes only from its own active seed row with a UID;
    children never inherit a parent's mapping.
    """
    edges = stg.where("is_jurisdiction").select("location_id", "location_name", "parent_location_id")
    walked = walk_tree(edges)
    # A reached node's jurisdiction children are always reached too (a child on a cycle would make
    # its parent unreachable), so leaves are read from the edges instead of walking the tree again.
    parents = edges.select(F.col("parent_location_id").alias("location_id")).where("location_id IS NOT NULL").distinct()
    parents = parents.withColumn("_has_child", F.lit(True))
    mapping = active_mappings(seed)
    return (
        walked.join(parents, "location_id", "left")
        .join(mapping, "location_id", "left")
        .select(
            "location_id",
            "location_name",
            "parent_location_id",
            "depth",
            "id_path",
            "name_path",
            F.col("_has_child").isNull().alias("is_leaf"),
            "reporting_facility_name",
            "reporting_dhis2_orgunit_uid",
        )
    )


def _anchor_start(name_path, anchors) -> F.Column:
    """1-based position of the first path element equal to an anchor name, NULL when none."""
    normalised = F.transform(name_path, lambda n: F.lower(F.trim(n)))
    hit = F.array_position(
        F.transform(normalised, lambda n: n.isin(list(anchors))), F.lit(True)
    )
    return F.when(hit > 0, hit)


def with_admin_path(tree: DataFrame, anchors=settings.LOCATION_ANCHORS) -> DataFrame:
    """Add admin_ids, admin_path (names) and admin_level: the path cut at its first anchor."""
    start = _anchor_start(F.col("name_path"), anchors)
    return (
        tree.withColumn("_start", start)
        .withColumn("admin_ids", F.when(F.col("_start").isNotNull(), F.slice("id_path", F.col("_start"), F.size("id_path"))))
        .withColumn("admin_path", F.when(F.col("_start").isNotNull(), F.slice("name_path", F.col("_start"), F.size("name_path"))))
        .withColumn("admin_level", F.size("admin_path").cast("int"))
        .withColumn("admin_level", F.when(F.col("admin_path").isNotNull(), F.col("admin_level")))
        .drop("_start")
    )


def level_columns(prefix: str = "") -> list:
    """Named level columns (ids and names) from admin_ids/admin_path at positions 1-7.

    A location above village level, or without an admin path, is its own village.
    """
    has_village = F.coalesce(F.col("admin_level") >= 7, F.lit(False))
    cols = []
    id_names = ("region_id", "district_id", "county_id", "subcounty_id", "parish_id", "health_facility_id", "village_id")
    for pos, (id_name, name) in enumerate(zip(id_names, settings.ADMIN_LEVEL_NAMES), start=1):
        level_id = F.get(F.col("admin_ids"), pos - 1)
        level_name = F.get(F.col("admin_path"), pos - 1)
        if pos == 7:
            level_id = F.when(has_village, level_id).otherwise(F.col("location_id"))
            level_name = F.when(has_village, level_name).otherwise(F.col("location_name"))
        cols.append(level_id.alias(prefix + id_name))
        cols.append(level_name.alias(prefix + name))
    return cols


def dim_locations(tree: DataFrame, stg: DataFrame, anchors=settings.LOCATION_ANCHORS) -> DataFrame:
    """The location dimension: seven named levels, reporting facility, UID and mapping level."""
    admin = with_admin_path(tree, anchors)
    details = stg.select("location_id", "status", "latitude", "longitude", "type_code", "last_updated", "extracted_at")
    mapping_level = (
        F.when(F.col("reporting_dhis2_orgunit_uid").isNull(), F.lit(None).cast("string"))
        .when(F.col("admin_level") >= 7, "village_zone")
        .when(F.col("admin_level") == 6, "health_facility")
        .otherwise("other_assigned_location")
    )
    return admin.join(details, "location_id", "left").select(
        "location_id",
        "location_name",
        "parent_location_id",
        "status",
        "latitude",
        "longitude",
        "admin_level",
        F.get(F.col("admin_path"), 0).alias("country_name"),
        *level_columns(),
        "reporting_facility_name",
        "reporting_dhis2_orgunit_uid",
        mapping_level.alias("mapping_level"),
        F.col("depth").alias("hierarchy_depth"),
        "is_leaf",
        "id_path",
        "name_path",
        "admin_ids",
        "admin_path",
    )


DIM_LOCATION_COLUMNS = (
    "location_id", "location_name", "parent_location_id", "status", "latitude", "longitude", "admin_level",
    "country_name", "region_name", "district_name", "county_name", "subcounty_name", "parish_name",
    "health_facility_name", "village_name", "reporting_facility_name", "reporting_dhis2_orgunit_uid",
    "mapping_level",
)


# ---------------------------------------------------------------------------
# Organization affiliations
# ---------------------------------------------------------------------------


def dim_organization_affiliations(affiliations: DataFrame, stg: DataFrame) -> DataFrame:
    """One row per affiliation and distinct location it covers (one NULL-location row when none)."""
    r = F.col("r")
    base = affiliations.select(
        F.col("resource_id").alias("affiliation_id"),
        tolerant_bool(r["active"], True).alias("is_active"),
        ref_id(r["organization"]["reference"]).alias("organization_id"),
        r["organization"]["display"].alias("organization_name"),
        ref_id(r["participatingOrganization"]["reference"]).alias("participating_organization_id"),
        r["participatingOrganization"]["display"].alias("participating_organization_name"),
        first_coding(first_of(r["code"]))["code"].alias("code"),
        F.explode_outer(r["location"]).alias("loc"),
    ).select(
        "*", ref_id(F.col("loc.reference")).alias("location_id"), F.col("loc.display").alias("location_display")
    ).drop("loc")
    # One row per affiliation and distinct location; the smallest display wins for repeats.
    keyed = base.groupBy(
        "affiliation_id", "location_id", "is_active", "organization_id", "organization_name",
        "participating_organization_id", "participating_organization_name", "code",
    ).agg(F.min("location_display").alias("location_display"))
    # An affiliation whose only locations are NULL keeps a single NULL row.
    has_location = keyed.where(F.col("location_id").isNotNull()).select("affiliation_id").distinct()
    keyed = keyed.join(has_location.withColumn("_has", F.lit(True)), "affiliation_id", "left").where(
        F.col("location_id").isNotNull() | F.col("_has").isNull()
    )
    names = stg.select("location_id", F.col("location_name").alias("_current_name"))
    return keyed.join(names, "location_id", "left").select(
        "affiliation_id",
        "location_id",
        "is_active",
        "organization_id",
        "organization_name",
        "participating_organization_id",
        "participating_organization_name",
        F.coalesce("_current_name", "location_display").alias("location_name"),
        "code",
    )


def location_affiliation_counts(dim: DataFrame, affiliations: DataFrame) -> DataFrame:
    """Every dimension location with its count of distinct active affiliations (0 when none)."""
    counts = (
        affiliations.where(F.col("is_active") & F.col("location_id").isNotNull())
        .groupBy("location_id")
        .agg(F.countDistinct("affiliation_id").alias("active_affiliation_count"))
    )
    return dim.select("location_id").join(counts, "location_id", "left").select(
        "location_id",
        F.coalesce("active_affiliation_count", F.lit(0)).cast("long").alias("active_affiliation_count"),
        (F.coalesce("active_affiliation_count", F.lit(0)) > 0).alias("has_active_affiliation"),
    )
