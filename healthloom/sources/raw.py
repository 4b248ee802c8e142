"""Reading replicated raw tables and selecting the current version of each resource.

A raw table is append history: one row per extracted version, sometimes
delivered twice.  The current version of a resource id is the row with the
latest extraction time, then the latest valid ``meta.lastUpdated`` (NULL
lowest), then the greatest extraction record id.  The choice is a ``max`` over
a struct ordered by those keys, so Spark combines partial maxima before the
shuffle and a resource id with very many versions never lands whole in one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from healthloom.functions.fhir import strict_timestamp, utc_time
from healthloom.runtime import table_path
from healthloom.sources import schemas

CURRENT_COLUMNS = ("resource_id", "version_id", "last_updated", "extracted_at", "raw_id", "resource")


def read_raw(spark: SparkSession, data_dir: str, resource_type: str) -> DataFrame:
    """The landed envelope rows of one resource type (table ``raw_<type>``)."""
    return spark.read.schema(schemas.RAW_ENVELOPE).parquet(table_path(data_dir, f"raw_{resource_type}"))


FILE_COLUMNS = ("path", "modificationTime", "length")


def landed_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One row per file of a landed table; only the listing is read, not the files."""
    return spark.read.format("binaryFile").load(table_path(data_dir, table)).select(*FILE_COLUMNS)


def read_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The envelope rows of some files of a raw table."""
    return spark.read.schema(schemas.RAW_ENVELOPE).parquet(*paths)


def with_header(raw: DataFrame, resource_type: str | None = None) -> DataFrame:
    """Envelope rows with the JSON id, version and last update parsed from the resource.

    With a ``resource_type`` the whole resource is parsed, in the same pass, to column ``r``.
    """
    schema = schemas.RESOURCE_SCHEMAS[resource_type] if resource_type else schemas.HEADER
    # Parsed once into a column; its fields are read in the next projection.
    parsed = raw.select("resource", "_airbyte_extracted_at", "_airbyte_raw_id", F.from_json("resource", schema).alias("r"))
    rows = parsed.select(
        F.col("r.id").alias("resource_id"),
        F.col("r.meta.versionId").alias("version_id"),
        strict_timestamp(F.col("r.meta.lastUpdated")).alias("last_updated"),
        F.col("_airbyte_extracted_at").alias("extracted_at"),
        F.col("_airbyte_raw_id").alias("raw_id"),
        F.col("resource"),
        *(["r"] if resource_type else []),
    )
    # Rows without an id expand to none.  A filter would be moved below the parsing and parse every resource for itself.
    return rows.select("*", F.explode(F.when(F.trim("resource_id") != "", F.array(F.lit(True)))).alias("_has_id")).drop("_has_id")


VERSION_KEYS = ("extracted_at", "last_updated", "raw_id", "version_id")


def latest_versions(rows: DataFrame, content: tuple = ("resource",)) -> DataFrame:
    """One current row per resource id from header-parsed rows (see ``with_header``), with the ``content`` columns.

    The current version is the maximum of a struct that starts with what orders the versions.
    """
    best = rows.groupBy("resource_id").agg(F.max(F.struct(*VERSION_KEYS, *content)).alias("v"))
    return best.select("resource_id", *[F.col("v")[c].alias(c) for c in ("version_id", "last_updated", "extracted_at", "raw_id", *content)])


def current_resources(raw: DataFrame) -> DataFrame:
    """One current row per resource id: version, last update, extraction time and JSON."""
    return latest_versions(with_header(raw))


def parse(current: DataFrame, resource_type: str, alias: str = "r") -> DataFrame:
    """Current rows with the resource parsed to its declared schema in column ``alias``."""
    return current.withColumn(alias, F.from_json("resource", schemas.RESOURCE_SCHEMAS[resource_type]))


def resource_scan_latest(spark: SparkSession, data_dir: str, resource_types=schemas.RAW_TABLES) -> DataFrame:
    """Current rows of every raw table, tagged with their resource type."""
    frames = [
        current_resources(read_raw(spark, data_dir, t)).select(F.lit(t).alias("resource_type"), *CURRENT_COLUMNS)
        for t in resource_types
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def incremental_rows(raw: DataFrame, watermark, overlap_days: int = 1) -> DataFrame:
    """Rows extracted at or after ``watermark`` minus the overlap; all rows without a watermark."""
    if watermark is None:
        return raw
    cutoff = utc_time(watermark) - F.expr(f"INTERVAL {int(overlap_days)} DAYS")
    return raw.where(F.col("_airbyte_extracted_at") >= cutoff)
