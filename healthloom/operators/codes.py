"""Code catalogues of the clinical facts, their review columns and the most-used codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOGUE_KEY = ("catalogue", "code_system", "code", "code_text", "category_code")
REVIEW_COLUMNS = ("is_reviewed", "mapped_concept", "review_note")
CATALOGUE_COLUMNS = (*CATALOGUE_KEY, "display", "usage_count", "first_seen_at", "last_seen_at", *REVIEW_COLUMNS)


def _catalogue(facts: DataFrame, name: str, system: str, code: str, display: str, text: str,
               category: str | None, seen: str | None) -> DataFrame:
    rows = facts.select(
        F.lit(name).alias("catalogue"),
        F.col(system).alias("code_system"),
        F.col(code).alias("code"),
        F.col(text).alias("code_text"),
        (F.col(category) if category else F.lit(None).cast("string")).alias("category_code"),
        F.col(display).alias("display"),
        (F.col(seen) if seen else F.lit(None).cast("timestamp")).alias("seen_at"),
    ).where(F.col("code").isNotNull() | F.col("code_text").isNotNull())
    return rows.groupBy(*CATALOGUE_KEY).agg(
        F.max("display").alias("display"),
        F.count(F.lit(1)).alias("usage_count"),
        F.min("seen_at").alias("first_seen_at"),
        F.max("seen_at").alias("last_seen_at"),
    )


def code_catalogues(conditions: DataFrame, flags: DataFrame, observations: DataFrame,
                    components: DataFrame) -> DataFrame:
    """One row per catalogue and distinct (system, code, text, category); NULL keys group together."""
    parts = [
        _catalogue(conditions, "condition", "code_system", "code", "code_display", "code_text", None, "extracted_at"),
        _catalogue(flags, "flag", "code_system", "code", "code_display", "code_display_text", None, "extracted_at")
        if "code_display_text" in flags.columns else
        _catalogue(flags.withColumn("_no_text", F.lit(None).cast("string")), "flag", "code_system", "code",
                   "code_display", "_no_text", None, "extracted_at"),
        _catalogue(observations, "observation", "code_system", "code", "code_display", "code_text",
                   "category_1_code", "extracted_at"),
        _catalogue(components, "observation_component", "component_system", "component_code",
                   "component_display", "component_text", None, None),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_review_columns(fresh: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Fresh counts with the reviews of the stored catalogue; codes that no longer occur stay as they were stored.

    Grouping treats NULL keys as equal, and each side has a key at most once.  New keys get NULL reviews.
    """
    counted = [c for c in fresh.columns if c not in CATALOGUE_KEY]
    no_review = F.lit(None).cast("struct<is_reviewed boolean, mapped_concept string, review_note string>")
    both = fresh.select(*CATALOGUE_KEY, F.struct(F.lit(True).alias("is_fresh"), *counted).alias("counted"), no_review.alias("review"))
    if stored is not None:
        both = both.unionByName(stored.select(
            *CATALOGUE_KEY, F.struct(F.lit(False).alias("is_fresh"), *counted).alias("counted"), F.struct(*REVIEW_COLUMNS).alias("review")))
    merged = both.groupBy(*CATALOGUE_KEY).agg(F.max("counted").alias("counted"), F.max("review").alias("review"))
    return merged.select(*CATALOGUE_KEY, "counted.*", "review.*").select(*CATALOGUE_COLUMNS)


def top_codes(catalogue: DataFrame, k: int = 100, buckets: int = 32) -> DataFrame:
    """The ``k`` most-used codes of each catalogue, ranked 1..k.

    Ties break on system, code, text and category ascending with NULLs last.
    Each catalogue is first cut to its top ``k`` within hash buckets, so no
    task ever ranks a whole catalogue.
    """
    from pyspark.sql import Window

    order = [F.col("usage_count").desc()] + [F.col(c).asc_nulls_last() for c in CATALOGUE_KEY[1:]]
    bucket = F.pmod(F.xxhash64(*CATALOGUE_KEY[1:]), F.lit(buckets))
    local = (
        catalogue.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy("catalogue", "_bucket").orderBy(*order)))
        .where(F.col("_r") <= k)
    )
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("catalogue").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "catalogue", F.col("rank").cast("int").alias("rank"), "code_system", "code", "code_text", "category_code",
        "display", "usage_count",
    )
